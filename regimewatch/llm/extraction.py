"""Extract the main text of web pages using a tree-structured graphical model over their block elements.

Every element is in one of three states: frame (an ancestor of the article), content, or boilerplate. Exactly one child
of a frame is on the path to the article. The potential between a parent and a child reflects how often an element with
that role and those features occurs in that state pair. Potentials are estimated from counts over labelled pages, and
sum-product message passing then gives each element's probability of being content.

Pages that mark their article with landmarks can be labelled automatically. The training data is augmented by masking
each page's landmarks and randomizing its layout, so the model generalizes to pages without landmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from regimewatch.functions.columns import alias_columns, deterministic_random
from regimewatch.llm.batches import BATCH_BYTES, batch_by_bytes, iter_texts, map_texts
from regimewatch.llm.dom import Page, Role
from regimewatch.llm.layouts import varied_page
from regimewatch.llm.rows import (
    column,
    pack_input_columns,
    text_or_empty,
    unpack_input_columns,
)
from regimewatch.llm.trees import TreeBatch
from regimewatch.runtime import register_pickle_by_value
from regimewatch.sources.literals import create_local_df

register_pickle_by_value(__name__)

FRAME, CONTENT, BOILERPLATE = STATES = range(3)
MAX_TRAINING_PAGES = 4_000

_SHARE_BIN_EDGES = (0.01, 0.1, 0.3, 0.5, 0.7, 0.9, 0.999)
_LENGTH_BIN_EDGES = (15, 30, 60, 120, 250, 500, 1500)
_N_FEATURES = 5
# An element is a wrapper if a child with the same role holds more than this share of its text.
_WRAPPER_SHARE_THRESHOLD = 0.95
# Axes: whether the page has a visible main landmark, role, feature, feature bin, parent state, child state.
_COUNTS_SHAPE = (
    2,
    len(Role),
    _N_FEATURES,
    len(_SHARE_BIN_EDGES) + 1,
    len(STATES),
    len(STATES),
)
# The pseudocount for a state pair that contradicts the markup, and the backoff weight of a feature's marginal.
_SURPRISE, _BACKOFF = 1e-6, 0.05
_BIN_SMOOTHING_WEIGHT = 0.05


@dataclass(frozen=True)
class ContentModel:
    """Counts of each element type per parent-child state pair. The size is fixed at about 6,500 values."""

    counts: np.ndarray

    @classmethod
    def from_table(cls, counts_df: DataFrame) -> "ContentModel":
        """Build a model by summing ``n`` per ``cell``, e.g. over one or more outputs of ``to_table``."""
        counts = np.zeros(_COUNTS_SHAPE)
        for cell, n in (
            counts_df.groupBy("cell").agg(*alias_columns(n="sum(n)")).collect()
        ):
            counts.flat[cell] = n
        return cls(counts)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame for storage."""
        cells = [
            (int(cell), int(self.counts.flat[cell]))
            for cell in np.flatnonzero(self.counts)
        ]
        return create_local_df(spark, cells, "cell bigint, n bigint")

    def log_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent-to-child log transition probabilities and each feature bin's log likelihood ratio."""
        transitions = self.counts[:, :, 0].sum(axis=2) + _prior_transitions()
        counts = _smooth_counts(self._with_borrowed_looks())
        pair_totals = counts.sum(axis=3, keepdims=True)
        marginal = counts.sum(axis=(4, 5), keepdims=True) / np.maximum(
            pair_totals.sum(axis=(4, 5), keepdims=True), 1
        )
        ratio = np.divide(
            counts,
            pair_totals * marginal,
            out=np.ones(_COUNTS_SHAPE),
            where=pair_totals * marginal > 0,
        )
        return np.log(transitions / transitions.sum(axis=-1, keepdims=True)), np.log(
            _BACKOFF + (1 - _BACKOFF) * ratio
        )

    def _with_borrowed_looks(self) -> np.ndarray:
        """Where a tag was never seen in a state pair, add one pseudocount with the other tags' feature distribution."""
        counts = self.counts.astype(float)
        unmarked = counts[0, : Role.PAGE]
        pooled = unmarked.sum(axis=0)
        unmarked += (
            (unmarked.sum(axis=2, keepdims=True) == 0)
            * pooled
            / np.maximum(pooled.sum(1, keepdims=True), 1)
        )
        return counts


def label_by_landmarks(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Append each page's text ``blocks`` and their ``is_content`` labels, as a starting point for annotators.

    A block is content if it is inside the page's main landmark and not inside a nested side landmark. The labels are
    null for a page without a main landmark.
    """

    def make_labeller():
        def label_batch(texts: list[bytes]) -> list[tuple]:
            batch = _PageBatch(texts)
            return list(zip(batch.texts, batch.landmark_labels()))

        return label_batch

    labelled = map_texts(
        text_or_empty(html_col),
        make_labeller,
        "struct<blocks: array<string>, is_content: array<boolean>>",
    )
    return unpack_input_columns(
        pack_input_columns(pages, page=labelled).select("*", "page.*"),
        "blocks",
        "is_content",
    )


def train_content_model(
    pages: DataFrame,
    label_col: str | None = None,
    html_col: str = "html",
    max_pages: int = MAX_TRAINING_PAGES,
) -> ContentModel:
    """Fit the model in a single aggregation over a hash-based sample of up to roughly ``max_pages`` pages.

    ``label_col`` holds one boolean per block returned by ``label_by_landmarks``; if omitted, labels are derived from
    landmarks. Pages with null labels or the wrong number of labels are skipped, and pages are deduplicated. With no
    labelled pages the model falls back to its prior, which follows landmarks and otherwise keeps all text.
    """
    label_cols = [column(label_col).alias("is_content")] if label_col else []
    candidates = pages.select(
        text_or_empty(html_col).alias("html"), *label_cols
    ).dropna()
    sample = candidates.where(
        deterministic_random(["html"], seed=0) * candidates.count() <= max_pages
    ).distinct()
    labelled = sample if label_col else label_by_landmarks(sample)
    examples = labelled.selectExpr("binary(html) AS html", "is_content")
    return ContentModel.from_table(
        examples.mapInArrow(_count_cells, "cell bigint, n bigint")
    )


def with_main_text(
    pages: DataFrame, model: ContentModel, html_col: str = "html"
) -> DataFrame:
    """Append ``text`` and ``confidence`` columns, replacing any existing columns with those names.

    The text consists of the blocks whose content probability is strictly above 0.5, joined by single spaces in page
    order. Character references are decoded and whitespace is collapsed. The confidence is the mean probability of the
    predicted block labels, or 1 for a page with no blocks.

    Null and empty pages yield empty text. Pages of any length and depth are parsed in full, and missing end tags are
    tolerated. Rows are processed independently, regardless of their other columns; empty input yields empty output.
    """
    transitions, evidence = model.log_tables()

    def make_extractor():
        return lambda texts: _PageBatch(texts).main_texts(transitions, evidence)

    extracted = map_texts(
        text_or_empty(html_col),
        make_extractor,
        "struct<text: string, confidence: double>",
    )
    return unpack_input_columns(
        pack_input_columns(pages, page=extracted).select("*", col("page.*")),
        "text",
        "confidence",
    )


def _prior_transitions() -> np.ndarray:
    """Return one pseudocount per parent state: follow landmarks and, without a main one, treat the rest as content."""
    prior = np.full((2, len(Role), len(STATES), len(STATES)), _SURPRISE)
    prior[:, :, BOILERPLATE, BOILERPLATE] = prior[:, Role.SIDE, :, BOILERPLATE] = 1
    prior[:, : Role.SIDE, CONTENT, CONTENT] = prior[:, Role.MAIN, FRAME, CONTENT] = 1
    prior[0, : Role.MAIN, FRAME, CONTENT] = prior[
        1, : Role.MAIN, FRAME, BOILERPLATE
    ] = 1
    prior[:, Role.AROUND_MAIN, FRAME, FRAME] = prior[
        :, Role.AROUND_MAIN, CONTENT, CONTENT
    ] = 1
    return prior


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Smooth counts across neighbouring bins so that a few outliers do not dominate a sparse bin."""
    bins = np.arange(counts.shape[3])
    kernel = _BIN_SMOOTHING_WEIGHT ** abs(bins[:, None] - bins)
    return np.einsum(
        "...bps,bn->...nps", counts, kernel / kernel.sum(axis=1, keepdims=True)
    )


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_COUNTS_SHAPE, np.int64)
    for batch in batches:
        examples = zip(iter_texts(batch["html"]), batch["is_content"].to_pylist())
        for chunk in batch_by_bytes(
            examples, BATCH_BYTES, lambda example: len(example[0])
        ):
            texts, labels = zip(*chunk)
            for is_augmented in False, True:
                _PageBatch(texts, is_augmented).count_into(counts, labels)
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})


class _PageBatch:
    """A batch of pages represented as a forest, with features for every node."""

    def __init__(self, texts: list[bytes], is_augmented: bool = False):
        pages = list(map(varied_page if is_augmented else Page, texts))
        self._is_varied = is_augmented
        sizes = [len(page.parents) for page in pages]
        offsets = np.cumsum([0, *sizes[:-1]])
        self.root = np.repeat(offsets, sizes)
        parents, depths, self.roles, self.claims = (
            np.array(
                [value for page in pages for value in getattr(page, name)], np.int64
            )
            for name in ("parents", "depths", "roles", "claims")
        )
        self.trees = TreeBatch(np.maximum(parents, 0) + self.root, depths)
        self.texts = [[text for _, text, _ in page.blocks] for page in pages]
        self._page_ends = np.cumsum([len(page.blocks) for page in pages])[:-1]
        blocks = [
            (offset + node, len(text), links)
            for offset, page in zip(offsets, pages)
            for node, text, links in page.blocks
        ]
        self.owners, chars, link_chars = np.array(blocks, np.int64).reshape(-1, 3).T
        self.chars = self.trees.subtree_sums(self._per_node(chars))
        direct_prose = self._per_node(chars - link_chars)
        self.prose = self.trees.subtree_sums(direct_prose)
        self.is_main, self.is_side = self._landmarks()
        self.bins = self._feature_bins(direct_prose)

    def main_texts(
        self, transitions: np.ndarray, evidence: np.ndarray
    ) -> list[tuple[str, float]]:
        """Return the extracted text and confidence for each page."""
        has_main, roles = self._view(self.is_main, self.is_side)
        feature_scores = sum(
            evidence[has_main, roles, feature, bins]
            for feature, bins in enumerate(self.bins)
        )
        potentials = (
            transitions[has_main, roles]
            + feature_scores * self._evidence_weights(roles)[:, None, None]
        )
        potentials[self.chars == 0] = [-np.inf, -np.inf, 0]
        # Boilerplate propagates to all descendants, so penalize a boilerplate parent of the main landmark.
        potentials[self.is_main, BOILERPLATE] += np.log(_SURPRISE)
        beliefs = self.trees.marginals(potentials).sum(axis=1)
        content_probs = np.split(beliefs[self.owners, CONTENT], self._page_ends)
        return [
            (
                " ".join(
                    text for text, is_content in zip(texts, probs > 0.5) if is_content
                ),
                np.maximum(probs, 1 - probs).mean() if texts else 1.0,
            )
            for texts, probs in zip(self.texts, content_probs)
        ]

    def landmark_labels(self) -> list[list[bool] | None]:
        """Return each page's per-block content labels, or None for a page without a main landmark."""
        is_content = self.trees.inherited(self.is_main) & ~self.trees.inherited(
            self.is_side
        )
        return [
            flags.tolist() if flags.any() else None
            for flags in np.split(is_content[self.owners], self._page_ends)
        ]

    def count_into(self, counts: np.ndarray, labels: list[list[bool] | None]) -> None:
        """Add the nodes of the labelled pages to ``counts`` in place.

        Each page is counted with its main landmark masked, with all landmarks masked and, unless augmented, unmasked.
        """
        is_valid = [
            flags is not None and len(flags) == len(texts)
            for flags, texts in zip(labels, self.texts)
        ]
        flags = [
            ok and bool(page_labels[i])
            for ok, page_labels, texts in zip(is_valid, labels, self.texts)
            for i in range(len(texts))
        ]
        states = self._states(np.array(flags, bool))
        parent_states = states[self.trees.parents]
        parent_states[self.trees.roots] = FRAME
        is_counted = np.isin(self.root, self.trees.roots[is_valid]) & (self.chars > 0)
        masked = np.zeros_like(self.is_main)
        unmasked_views = [] if self._is_varied else [(self.is_main, self.is_side)]
        for landmarks in *unmasked_views, (masked, self.is_side), (masked, masked):
            for feature, bins in enumerate(self.bins):
                np.add.at(
                    counts,
                    (*self._view(*landmarks), feature, bins, parent_states, states),
                    is_counted,
                )

    def _evidence_weights(self, roles: np.ndarray) -> np.ndarray:
        """Downweight correlated evidence: siblings with the same role share a weight of 1, and wrappers get 0."""
        parents = self.trees.parents
        sibling_group = parents * len(Role) + roles
        n_siblings = np.maximum(
            np.bincount(sibling_group, self.chars > 0)[sibling_group], 1
        )
        fills_parent = (roles == roles[parents]) & (
            self.chars > _WRAPPER_SHARE_THRESHOLD * self.chars[parents]
        )
        return (self.trees.child_sums(fills_parent) == 0) / n_siblings

    def _states(self, is_content: np.ndarray) -> np.ndarray:
        """Derive node states from block labels. Content starts at the main landmark or where its blocks branch."""
        has_direct_content = self._per_node(is_content) > 0
        has_content = self.trees.subtree_sums(has_direct_content) > 0
        starts_content = has_content & (
            has_direct_content | self.is_main | (self.trees.child_sums(has_content) > 1)
        )
        return np.where(
            has_content,
            np.where(self.trees.inherited(starts_content), CONTENT, FRAME),
            BOILERPLATE,
        )

    def _view(
        self, is_main: np.ndarray, is_side: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given the visible landmarks, return whether each node's page has a main landmark, and the node's role."""
        has_main = np.isin(self.root, self.root[is_main]).astype(int)
        contains_main = self.trees.subtree_sums(is_main) > 0
        return has_main, np.select(
            [is_main, contains_main, is_side],
            [Role.MAIN, Role.AROUND_MAIN, Role.SIDE],
            self.roles,
        )

    def _landmarks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for the main landmark (at most one per page) and the side landmarks that do not enclose it."""
        is_side = self.claims < 0
        # An article inside a side landmark is a teaser or a comment, unless it holds most of the page's prose.
        is_eligible = ~self.trees.inherited(is_side) | (
            2 * self.prose > self.prose[self.root]
        )
        candidates = np.flatnonzero((self.claims > 0) & (self.chars > 0) & is_eligible)
        sort_keys = (-self.prose, -self.claims, self.trees.inherited(is_side))
        ranked = candidates[np.lexsort([key[candidates] for key in sort_keys])]
        is_main = np.zeros_like(is_side)
        is_main[ranked[np.unique(self.root[ranked], return_index=True)[1]]] = True
        return is_main, is_side & (self.trees.subtree_sums(is_main) == 0)

    def _feature_bins(self, direct_prose: np.ndarray) -> list[np.ndarray]:
        """Bin each node's features: share of page prose, non-link share, paragraph share, heading flag and length."""
        is_paragraph = np.isin(self.roles, [Role.PARAGRAPH, Role.HEADING])
        paragraph_chars = direct_prose + self.trees.child_sums(
            self.prose * is_paragraph
        )
        shares = [
            self.prose / np.maximum(self.prose[self.root], 1),
            self.prose / np.maximum(self.chars, 1),
            paragraph_chars / np.maximum(self.prose, 1),
            np.minimum(self.trees.child_sums(self.roles == Role.HEADING), 1),
        ]
        return [
            *(np.digitize(share, _SHARE_BIN_EDGES) for share in shares),
            np.digitize(self.chars, _LENGTH_BIN_EDGES),
        ]

    def _per_node(self, block_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, block_values, len(self.root))
