"""Mixing sources by temperature, in SQL.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the corpus as it is and 0 makes all sources
equal. The exponent is searched by bisection, and the weights become token budgets. Each source is dealt into blocks
and read in epochs, each with its own permutation of the blocks, until its budget is spent.

The permutations are hashes, so the place where a budget ends is one row per source, and documents are selected
where they lie: with a lookup and a filter, and without being sorted or shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, regexp_count, xxhash64

from regimewatch.functions.columns import alias_columns, with_sql
from regimewatch.llm.rows import (
    column,
    group_key,
    pack_input_columns,
    row_key,
    text_or_empty,
    unpack_input_columns,
)
from regimewatch.operators.skew import lookup_join
from regimewatch.sources.storage import materialize

# A larger source gets larger blocks, which bounds the rows of the running sum over one source's blocks.
MAX_BLOCKS = 2**18
# One pass over the sources makes seven halvings at once; three passes fix the exponent to within 5e-7.
_POINTS_PER_PASS, _PASSES = 2**7, 3
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixSettings:
    """The mix has ``budget_share`` times the corpus's tokens.

    Its weights are flattened until their entropy is ``target_entropy`` times that of equal weights, or until some
    source would be read more than ``max_epochs`` times. A corpus that is that even already keeps its shares.
    """

    target_entropy: float = 0.98
    max_epochs: float = 2.0
    budget_share: float = 0.8
    block_tokens: int = 50_000
    seed: int = 42

    def __post_init__(self):
        if not (
            0 <= self.target_entropy <= 1
            and 0 < self.budget_share <= self.max_epochs
            and self.block_tokens > 0
        ):
            raise ValueError(
                "The entropy must be from 0 to 1, and the budget above 0 and within the allowed epochs."
            )


def mix_sources(
    docs: DataFrame,
    settings: MixSettings = MixSettings(),
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens_col: str | None = None,
) -> DataFrame:
    """The rows of the mix: each document once for every epoch that reaches it.

    Appends ``n_tokens``, ``source_weight``, ``epoch``, ``block`` and ``mix_position``, replacing columns so named.
    Reading by ``mix_position``, from 0 to 1, interleaves the sources' blocks in proportion. Tokens are taken from
    ``tokens_col``, or else are words. A source falls short of its budget by less than one document.

    A null source is a source of its own. Null and empty texts, and null or negative counts, cost no tokens and are
    drawn like any other document; a source without any tokens gets no weight and no rows. A document of any length is
    taken whole or not at all. Repeated rows are drawn together, and ties are broken by a hash of id and text, so the
    partitioning does not matter. No rows give no rows.
    """
    mixed = _build_mix(docs, settings, source_col, id_col, text_col, tokens_col)
    return unpack_input_columns(
        mixed, "n_tokens", "source_weight", "epoch", "block", "mix_position"
    )


def resample_sources(
    docs: DataFrame,
    settings: MixSettings = MixSettings(),
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens_col: str | None = None,
) -> DataFrame:
    """The rows of ``mix_sources`` with only their own columns."""
    return unpack_input_columns(
        _build_mix(docs, settings, source_col, id_col, text_col, tokens_col)
    )


def with_temperature_weights(
    sources: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add ``exponent``, ``source_weight`` and ``budget`` to a table with each source's positive ``source_tokens``."""
    total = sources.agg(F.sum("source_tokens")).first()[0] or 1
    shares = with_sql(sources, {"share": f"source_tokens / {total}D"})
    exponent, scale = _search_exponent(shares, settings)
    weighted = with_sql(
        shares,
        {
            "exponent": f"{exponent}D",
            "source_weight": f"pow(share, {exponent}D) / {scale}D",
        },
    )
    return with_sql(
        weighted,
        {"budget": f"bigint(round(source_weight * {settings.budget_share * total}D))"},
    )


def _search_exponent(shares: DataFrame, settings: MixSettings) -> tuple[float, float]:
    """The least exponent at which neither entropy nor repetition is over its limit, and the sum of the powers there.

    Both fall as the exponent rises, so the acceptable exponents are an interval that ends at 1.
    """
    low, high, scale = 0.0, 1.0, 1.0
    for _ in range(_PASSES):
        step = (high - low) / _POINTS_PER_PASS
        points = shares.selectExpr(
            "share", f"explode(sequence(0, {_POINTS_PER_PASS})) AS point"
        )
        powers = with_sql(points, {"power": f"pow(share, {low}D + point * {step}D)"})
        measured = powers.groupBy("point").agg(
            *alias_columns(
                scale="sum(power)",
                entropy="coalesce(try_divide(ln(sum(power)) - sum(power * ln(power)) / sum(power), ln(count(*))), 1)",
                epochs=f"{settings.budget_share}D * max(power / share) / sum(power)",
            )
        )
        acceptable = (col("entropy") <= settings.target_entropy + _TOLERANCE) & (
            col("epochs") <= settings.max_epochs + _TOLERANCE
        )
        least = measured.where(acceptable).orderBy("point").first()
        if least is None:
            break
        high = low + least.point * step
        scale = least.scale
        low = max(high - step, low)
    return high, scale


def _build_mix(
    docs: DataFrame,
    settings: MixSettings,
    source_col: str,
    id_col: str,
    text_col: str,
    tokens_col: str | None,
) -> DataFrame:
    rows = pack_input_columns(
        docs,
        source=group_key(source_col),
        draw=xxhash64(lit(settings.seed), row_key(id_col, text_col)),
        n_tokens=_token_count(text_col, tokens_col),
    )
    sized = materialize(rows.select("source", "draw", "n_tokens"))
    schedule = materialize(
        _with_cutoff_document(
            sized,
            _with_cutoff_block(
                sized, _compute_source_budgets(sized, settings), settings
            ),
        )
    )
    read = (
        lookup_join(rows, schedule, ["source"], salt_by=["draw"], counted_in=sized)
        .selectExpr(
            "*",
            "explode(sequence(0, full_epochs)) AS epoch",
            "pmod(draw, n_blocks) AS block",
        )
        .withColumn("turn", expr(_block_sort_key("epoch", settings)))
        .where(
            "epoch < full_epochs OR turn < last_turn OR (turn = last_turn AND draw <= last_draw)"
        )
    )
    progress = "(epoch + turn / pow(2, 64) + 0.5) / (full_epochs + coalesce(last_turn / pow(2, 64) + 0.5, 0))"
    return with_sql(read, {"mix_position": progress})


def _token_count(text_col: str, tokens_col: str | None) -> Column:
    counted = (
        column(tokens_col)
        if tokens_col
        else regexp_count(text_or_empty(text_col), lit(r"\S+"))
    )
    return greatest(counted.cast("long"), lit(0))


def _block_sort_key(epoch: str, settings: MixSettings) -> str:
    """A block's place in an epoch's permutation."""
    return f"xxhash64({settings.seed}, source, {epoch}, block)"


def _compute_source_budgets(sized: DataFrame, settings: MixSettings) -> DataFrame:
    """Each source's budget as ``full_epochs`` and a ``remainder`` of tokens."""
    sources = (
        sized.groupBy("source")
        .agg(*alias_columns(source_tokens="sum(n_tokens)"))
        .where("source_tokens > 0")
    )
    budgets = with_temperature_weights(materialize(sources), settings).selectExpr(
        "source",
        "source_weight",
        f"least(ceil(source_tokens / {settings.block_tokens}), {MAX_BLOCKS}) AS n_blocks",
        "budget DIV source_tokens AS full_epochs",
        "budget % source_tokens AS remainder",
    )
    return materialize(budgets)


def _with_cutoff_block(
    sized: DataFrame, budgets: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add the block in which each source's remainder runs out, and the ``room`` left on reaching it."""
    blocks = (
        lookup_join(sized, budgets.where("remainder > 0"), ["source"])
        .groupBy(
            "source",
            "full_epochs",
            "remainder",
            *alias_columns(block="pmod(draw, n_blocks)"),
        )
        .agg(*alias_columns(n_tokens="sum(n_tokens)"))
        .withColumn("last_turn", expr(_block_sort_key("full_epochs", settings)))
    )
    last = (
        with_sql(
            blocks,
            {
                "room": "remainder + n_tokens - sum(n_tokens) OVER (PARTITION BY source ORDER BY last_turn)"
            },
        )
        .where("room >= 0 AND room < n_tokens")
        .selectExpr("source", "block AS last_block", "last_turn", "room")
    )
    return materialize(budgets.join(last, "source", "left"))


def _with_cutoff_document(sized: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add the last document of that block which still fits, if any does."""
    documents = (
        lookup_join(sized, schedule, ["source"])
        .where("pmod(draw, n_blocks) = last_block")
        .groupBy("source", "room", "draw")
        .agg(*alias_columns(n_tokens="sum(n_tokens)"))
    )
    spent = with_sql(
        documents, {"spent": "sum(n_tokens) OVER (PARTITION BY source ORDER BY draw)"}
    )
    last = (
        spent.where("spent <= room")
        .groupBy("source")
        .agg(*alias_columns(last_draw="max(draw)"))
    )
    return schedule.join(last, "source", "left")
