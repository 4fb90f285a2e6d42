"""Quality rules whose cutoffs come with a guarantee on false rejections ("Learn then Test", Angelopoulos et al., 2021).

Every rule's cutoff moves along one ladder of levels, from lenient to strict. For each stratum and level, an exact
binomial test on labelled documents asks whether the rules together reject too many good ones. The levels are nested,
so testing them in order costs no confidence, and a Bonferroni correction covers the strata. Any level that passes
may then be chosen. The ladder is fixed beforehand, so all labels serve as the holdout. Everything here is SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from regimewatch.functions.columns import alias_columns, with_sql
from regimewatch.llm.binomial import binomial_p_value
from regimewatch.llm.rows import (
    column,
    with_columns_evaluated_once,
    group_key,
    pack_input_columns,
    text_or_empty,
    unpack_input_columns,
)
from regimewatch.operators.skew import lookup_join
from regimewatch.sources.storage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ``signal``, SQL over ``SIGNALS``, lies beyond the cutoff on the side of ``lenient``."""

    name: str
    signal: str
    lenient: float
    strict: float

    def cutoff(self, level: str, n_levels: int) -> str:
        """SQL for the cutoff at a level from 0 to ``n_levels``."""
        return f"{self.lenient}D + ({self.strict}D - {self.lenient}D) * {level} / {n_levels}"

    def failing_level(self, n_levels: int) -> str:
        """SQL for the lowest level that rejects the document, which may lie beyond the ladder."""
        position = f"(({self.signal}) - {self.lenient}D) / ({self.strict}D - {self.lenient}D) * {n_levels}"
        return f"greatest(coalesce(floor({position}), {n_levels}) + 1, 0)"


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.02),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 30, 7),
    QualityRule("short_words", "try_divide(word_chars, n_words)", 1, 3.8),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.9, 0.1),
    QualityRule("digits", "try_divide(n_digits, word_chars)", 0.9, 0.15),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
)


@dataclass(frozen=True)
class QualityPolicy:
    """With probability ``confidence``, the rules reject at most ``max_false_rejection`` of the good documents that
    pass the base checks, in all strata at once."""

    strata: Sequence[str] = ("lang",)
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[QualityRule] = RULES
    n_levels: int = 50

    def __post_init__(self):
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
            and self.rules
            and self.n_levels > 0
        ):
            raise ValueError(
                "A policy needs rules, levels, a rate between 0 and 1 and a confidence between 0.5 and 1."
            )


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Choose each stratum's cutoffs from ``labels``, a table of ids with 1 for good and 0 for bad.

    Of the certified levels, the one with the fewest labelled errors is taken, and the middle one on a tie. Returns
    ``stratum``, ``level``, ``cutoffs`` by rule, ``p_value`` and the counts behind it. A stratum with too few labels
    to certify any level has no row, and neither has one without labels.

    Null labels, null ids and unknown ids are ignored. Copies of a text are no new evidence and count once, as good
    if any of their labels says so. A null stratum value is a stratum of its own.
    """
    counts = materialize(
        _count_labels_by_level(docs, labels, policy, id_col, text_col, label_col)
    )
    n_strata = counts.select("stratum").distinct().count()
    tested = (
        counts.selectExpr("*", f"explode(sequence(0, {policy.n_levels})) AS level")
        .groupBy("stratum", "level")
        .agg(
            *alias_columns(
                n_good="sum(good)",
                n_bad="sum(bad)",
                n_good_rejected="sum(IF(failing_level <= level, good, 0))",
                n_bad_rejected="sum(IF(failing_level <= level, bad, 0))",
            )
        )
    )
    # The p-value never falls as the level rises, so this filter is the test in fixed sequence.
    p_value = binomial_p_value("n_good_rejected", "n_good", policy.max_false_rejection)
    certified = with_columns_evaluated_once(tested, p_value=p_value).where(
        col("p_value") * n_strata <= 1 - policy.confidence
    )
    place = (
        "rank() OVER (PARTITION BY stratum ORDER BY n_good_rejected - n_bad_rejected)"
    )
    middle = (
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY level) OVER (PARTITION BY stratum)"
    )
    best = with_sql(certified, {"place": place}).where("place = 1")
    chosen = (
        with_sql(best, {"middle": middle})
        .where("level = middle")
        .drop("place", "middle")
    )
    cutoffs = ", ".join(
        f"'{rule.name}', {rule.cutoff('level', policy.n_levels)}"
        for rule in policy.rules
    )
    return materialize(with_sql(chosen, {"cutoffs": f"map({cutoffs})"}))


def evaluate_quality(
    docs: DataFrame,
    cutoffs: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Append ``SIGNALS``, ``base_failed``, ``failed_rules`` and ``kept`` to every row, replacing columns so named.

    The base checks reject texts of under 50 words and those with over half their words in repeated 3-word windows.
    So null and empty texts, whose signals are all 0, are rejected. A stratum without cutoffs gets only the base checks.
    A signal equal to its cutoff passes. Texts of any length are measured whole, each row is judged by itself whatever
    its id, and no rows give no rows.
    """
    return unpack_input_columns(
        _apply_quality_rules(docs, cutoffs, policy, id_col, text_col),
        *SIGNALS,
        "base_failed",
        "failed_rules",
        "kept",
    )


def drop_low_quality(
    docs: DataFrame,
    cutoffs: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns and repeats."""
    return unpack_input_columns(
        _apply_quality_rules(docs, cutoffs, policy, id_col, text_col).where("kept")
    )


def _apply_quality_rules(
    docs: DataFrame,
    cutoffs: DataFrame,
    policy: QualityPolicy,
    id_col: str,
    text_col: str,
) -> DataFrame:
    rows = pack_input_columns(
        docs,
        id=column(id_col),
        stratum=group_key(*policy.strata),
        text=text_or_empty(text_col),
    )
    rows = lookup_join(
        rows,
        cutoffs.select("stratum", "level"),
        ["stratum"],
        "left",
        salt_by=["id", "text"],
    )
    failures = (
        f"IF({rule.failing_level(policy.n_levels)} <= level, '{rule.name}', NULL)"
        for rule in policy.rules
    )
    judged = with_sql(
        _with_signals(rows),
        {"failed_rules": f"array_compact(array({', '.join(failures)}))"},
    )
    return with_sql(judged, {"kept": "NOT base_failed AND size(failed_rules) = 0"})


def _count_labels_by_level(
    docs: DataFrame,
    labels: DataFrame,
    policy: QualityPolicy,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """How many ``good`` and ``bad`` labelled texts of each stratum are first rejected at each level."""
    verdicts = materialize(
        labels.select(
            column(id_col).alias("id"),
            (column(label_col).cast("int") > 0).alias("is_good"),
        )
        .dropna()
        .groupBy("id")
        .agg(*alias_columns(is_good="bool_or(is_good)"))
    )
    texts = docs.select(
        column(id_col).alias("id"),
        group_key(*policy.strata).alias("stratum"),
        text_or_empty(text_col).alias("text"),
    )
    levels = ", ".join(rule.failing_level(policy.n_levels) for rule in policy.rules)
    return (
        _with_signals(lookup_join(texts, verdicts, ["id"]))
        .where("NOT base_failed")
        .groupBy(
            "stratum",
            *alias_columns(
                failing_level=f"least({levels}, {policy.n_levels + 1})",
                copy="xxhash64(text)",
            ),
        )
        .agg(*alias_columns(is_good="bool_or(is_good)"))
        .groupBy("stratum", "failing_level")
        .agg(*alias_columns(good="count_if(is_good)", bad="count_if(NOT is_good)"))
    )


def _with_signals(rows: DataFrame) -> DataFrame:
    """Measure each ``text`` within its row. Repeats are found by sorting, so long texts cost n log n."""
    given = rows.columns
    rows = with_columns_evaluated_once(
        rows,
        words=r"regexp_extract_all(text, r'\S+', 0)",
        lines=r"filter(split(text, '\n'), line -> line RLIKE r'\S')",
    )
    rows = with_columns_evaluated_once(
        rows, starts="slice(sequence(0, size(words)), 1, greatest(size(words) - 2, 0))"
    )
    rows = with_columns_evaluated_once(
        rows,
        hashes="transform(starts, at -> xxhash64(words[at], words[at + 1], words[at + 2]))",
    )
    rows = with_columns_evaluated_once(
        rows, windows="sort_array(arrays_zip(hashes, starts))"
    )
    rows = with_columns_evaluated_once(
        rows, sorted_hashes="windows.hashes", places="windows.starts"
    )
    twins = """filter(starts, i -> sorted_hashes[i] <=> get(sorted_hashes, i + 1)
        AND slice(words, places[i] + 1, 3) = slice(words, places[i + 1] + 1, 3))"""
    rows = with_columns_evaluated_once(
        rows,
        repeats=f"sort_array(flatten(transform({twins}, i -> array(places[i], places[i + 1]))))",
    )
    rows = with_columns_evaluated_once(
        rows,
        n_words="bigint(size(words))",
        word_chars="bigint(length(concat_ws('', words)))",
        n_symbols="bigint(regexp_count(text, '[#*$%&|<>]'))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words="""aggregate(
            transform(repeats, (at, i) -> least(at - get(repeats, i - 1), 3)), 0L, (total, new) -> total + new)""",
        n_lines="bigint(size(lines))",
        n_capitals=r"bigint(regexp_count(text, r'\p{Lu}'))",
        n_digits="bigint(regexp_count(text, '[0-9]'))",
    ).select(*given, *SIGNALS)
    return with_sql(
        rows,
        {
            "base_failed": f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        },
    )
