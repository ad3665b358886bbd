"""Find word pairs at edit distance 1 by traversing a trie stored as an edge table.

A search state consists of a word, a position, a node and an edit count. States are joined with the edges level by
level, and those that reach a leaf with one edit identify neighbours. Three optimizations keep the frontier small:

- There is one trie per word length and direction. A single edit leaves half of a word unchanged, so traversal starts
  after that half (Mihov and Schulz, 2004), far from the root that every word would otherwise visit.
- Edit distance is symmetric, so only deletions and substitutions with a greater letter are considered.
- Paths are compressed: each edge label runs to the next branch, so long words need no more levels than short ones.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    concat,
    explode,
    greatest,
    left,
    lit,
    log2,
    reverse,
    sequence,
    shiftright,
    struct,
    substr,
    when,
)

from sector_signals.llm.documents import eager_shuffle_cleanup, skew_join
from sector_signals.sources.scratch import ScratchTable, frees_scratch, materialize

_STATE_COLUMNS = ("backward", "word", "n", "surplus", "position", "node", "edits")


@frees_scratch
def near_words(words: DataFrame) -> DataFrame:
    """Return each pair of words that differ by one inserted, deleted or substituted code point, exactly once.

    ``words`` must be a materialized table of distinct, non-empty ``word`` values with a count ``n``. Pairs are
    returned as structs ``a`` and ``b``, each containing both fields.
    """
    directed_words = words.select(
        explode(lit([False, True])).alias("backward"), "word", "n"
    )
    directed_words = directed_words.withColumn(
        "word", _reverse_if_backward(col("word"))
    )
    states = _start(directed_words, explode(lit([0, 1])))
    frontier = None
    matches = []
    with eager_shuffle_cleanup(words.sparkSession):
        for edges in _build_edge_levels(_start(directed_words, lit(0))):
            previous_frontier, frontier = frontier, ScratchTable(
                _advance_states(states, edges)
            )
            if previous_frontier:
                previous_frontier.free()
            matches.append(materialize(_neighbours(frontier.rows)))
            states = frontier.rows.filter(col("node").isNotNull()).select(
                *_STATE_COLUMNS
            )
    # Deduplicate: a deletion from a run of repeated letters spanning the midpoint is found in both directions.
    return reduce(DataFrame.union, matches).distinct()


def _start(directed_words: DataFrame, length_diff: Column) -> DataFrame:
    """Initialize each word's state in the trie of words ``length_diff`` letters shorter, after the half that must match.

    A node ID combines the trie's word length and direction with the prefix leading to the node.
    """
    target_length = F.length("word") - col("surplus")
    midpoint = shiftright(target_length + when(col("backward"), 0).otherwise(1), 1)
    node = concat(
        target_length.cast("string"),
        when(col("backward"), "<").otherwise(">"),
        left("word", midpoint),
    )
    return directed_words.withColumn("surplus", length_diff).withColumns(
        {"position": midpoint, "node": node, "edits": lit(0)}
    )


def _build_edge_levels(words: DataFrame) -> Iterator[DataFrame]:
    """Yield the edges of each trie level. An edge links a ``node`` via a ``label`` to a ``child`` or a ``leaf`` word."""
    words = words.select("word", "n", "position", "node")
    current_level = None
    while True:
        words = words.withColumn("letter", _substring("word", col("position"), 1))
        edges = ScratchTable(_build_edges(words))
        yield edges.rows
        internal_edges = edges.rows.filter(col("child").isNotNull()).select(
            "node", "letter", "label", "child"
        )
        if internal_edges.isEmpty():
            return
        next_words = skew_join(words, internal_edges, ["node", "letter"]).select(
            "word",
            "n",
            (col("position") + F.length("label")).alias("position"),
            col("child").alias("node"),
        )
        previous_level = current_level
        current_level = ScratchTable(next_words)
        for table in filter(None, (previous_level, edges)):
            table.free()
        words = current_level.rows


def _build_edges(words: DataFrame) -> DataFrame:
    """Build one level of edges. The common prefix of all words under an edge is that of the minimum and maximum word."""
    branches = words.groupBy("node", "letter", "position").agg(
        F.min("word").alias("least"),
        F.max("word").alias("greatest"),
        F.max("n").alias("n"),
    )
    is_leaf = col("least") == col("greatest")
    suffix = _substring("least", col("position"))
    common_prefix = left(
        suffix, _common_prefix_length(suffix, _substring("greatest", col("position")))
    )
    return branches.withColumn(
        "label", when(is_leaf, suffix).otherwise(common_prefix)
    ).select(
        "node",
        "letter",
        "label",
        when(~is_leaf, concat("node", "label")).alias("child"),
        when(is_leaf, col("least")).alias("leaf"),
        when(is_leaf, col("n")).alias("leaf_n"),
    )


def _advance_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each state along every edge that it matches exactly or by using its one allowed edit."""
    length_diff = col("surplus")
    label = col("label")
    suffix = _substring("word", col("position"))
    is_exact = suffix.startswith(label)
    window = left(suffix, F.length(label) + length_diff)
    # If any single edit produces the label, so does an edit at the first mismatch.
    prefix_length = when(
        suffix.startswith(col("letter")), _common_prefix_length(label, window)
    ).otherwise(0)
    matches_after_edit = _substring(window, prefix_length + 1) == _substring(
        label, prefix_length + 1 - length_diff
    )
    can_edit = (col("edits") == 0) & ((length_diff == 1) | (label > window))
    state_updates = {
        "position": col("position") + F.length(when(is_exact, label).otherwise(window)),
        "node": col("child"),
        "edits": when(is_exact, col("edits")).otherwise(1),
    }
    transitions = skew_join(states, edges, ["node"]).filter(
        is_exact | (can_edit & matches_after_edit)
    )
    return transitions.withColumns(state_updates).select(
        *_STATE_COLUMNS, "leaf", "leaf_n"
    )


def _neighbours(states: DataFrame) -> DataFrame:
    """Extract word pairs from leaf states. Reaching a shorter leaf with no edits counts as deleting the last letter."""
    leaf_states = states.filter(
        col("leaf").isNotNull() & (greatest("edits", "surplus") == 1)
    )
    return leaf_states.select(
        struct(_reverse_if_backward(col("word")).alias("word"), "n").alias("a"),
        struct(
            _reverse_if_backward(col("leaf")).alias("word"), col("leaf_n").alias("n")
        ).alias("b"),
    )


def _reverse_if_backward(word: Column) -> Column:
    return when(col("backward"), reverse(word)).otherwise(word)


def _substring(text: Column | str, start: Column, length: int | None = None) -> Column:
    return substr(text, start + 1, None if length is None else lit(length))


def _common_prefix_length(text: Column, other: Column) -> Column:
    """Find the common prefix length by binary search. ``text`` must be non-empty and not a prefix of ``other``."""

    def extend_prefix(acc: Column, bit: Column) -> Column:
        candidate = acc + call_function("shiftleft", lit(1), bit)
        return when(
            left(text, candidate) == left(other, candidate), candidate
        ).otherwise(acc)

    return aggregate(
        sequence(log2(F.length(text)).cast("int"), lit(0), lit(-1)),
        lit(0),
        extend_prefix,
    )
