"""Find precedents for recent deals using a branch-and-bound nearest-neighbour search on IDF-weighted title words.

Deal headlines share common words, so joining on words would approach a cross join. Instead, words are sorted
from rare to common, and each pair belongs to a cell keyed by its first shared words. Within a cell, the
historical deals with the smallest norms (``leaders``) gain most from these words and are scored first. This sets
a similarity threshold for the recent deal, and a cell is pruned once none of its other deals could exceed that
threshold even by sharing every remaining word. An unpruned cell is searched exhaustively if it is small, and
otherwise split on the next shared word. Deals with identical words are deduplicated and searched only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    ln,
    map_from_arrays,
    map_values,
    map_zip_with,
    md5,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from sector_signals.clock import Clock
from sector_signals.functions.text import tokenize_words
from sector_signals.operators.momentum import RECENT_DAYS, is_recent
from sector_signals.scaling.joins import Lookup, salted_join
from sector_signals.scaling.ordering import top_n_per_key
from sector_signals.sources.scratch import frees_scratch, materialize
from sector_signals.tuning import get_tuning_value
from sector_signals.vocabulary import DEAL_TYPES

MAX_PRECEDENTS = 5

# Each split fans a search out by its remaining words, so fall back to exhaustive search beyond these limits.
_MAX_CELL_DEPTH = 4
_MAX_WORDS_TO_SPLIT = 24

_DEAL_KEY = ["sector_id", "seq"]
_PAIR_KEY = [*_DEAL_KEY, "match_seq"]
_CELL_KEY = ["sector_id", "tipo", "cell"]


@frees_scratch
def comparable_deals(
    relevant: DataFrame, clock: Clock, count: int = MAX_PRECEDENTS, quality: float = 1.0
) -> DataFrame:
    """For each deal in the last 30 days, find the ``count`` most similar historical deals of the same sector and type.

    Each cosine similarity is at least ``quality`` times the optimum at its rank. Values below 1 prune far more cells.
    """
    tile_size = get_tuning_value(relevant.sparkSession, "membersPerTile")
    vectors = Lookup(
        _build_term_vectors(relevant.filter(col("tipo").isin(*DEAL_TYPES)))
    )
    root_deals = vectors.table.withColumns({"cell": lit(0), "shared": lit(0.0)})
    dedup_key = ["sector_id", "tipo", "wording"]
    recent = root_deals.filter(is_recent(clock))
    queries = distinct_queries = materialize(
        top_n_per_key(recent, dedup_key, ["seq"], 1)
    )
    historical = root_deals.filter(col("date") < clock.days_ago(RECENT_DAYS))
    historical = materialize(top_n_per_key(historical, dedup_key, ["seq"], count))

    candidates = None
    for depth in range(1, _MAX_CELL_DEPTH + 1):
        queries = _split_cells(queries)
        historical = _split_cells(historical)
        cell_index = historical.select(
            *_CELL_KEY,
            *[col(name).alias(f"match_{name}") for name in ("seq", "norm", "reach")],
        )
        searches = Lookup(_summarize_cells(cell_index, count)).join(
            queries, _CELL_KEY, stored=True
        )
        seed_pairs = searches.select(*_DEAL_KEY, explode("leaders").alias("match_seq"))
        top_matches = materialize(
            _select_top_matches(
                seed_pairs if candidates is None else candidates.union(seed_pairs),
                vectors,
                count,
            )
        )

        should_split = (
            (col("deals") > tile_size)
            & (col("words_left") <= _MAX_WORDS_TO_SPLIT)
            & lit(depth < _MAX_CELL_DEPTH)
        )
        unpruned = _prune_searches(searches, top_matches, count, quality)
        unpruned = materialize(
            unpruned.withColumn("terms", when(should_split, col("terms")))
        )
        queries = unpruned.filter(col("terms").isNotNull())
        candidates = top_matches.select(*_PAIR_KEY).union(
            _search_exhaustively(
                unpruned.filter(col("terms").isNull()), cell_index, tile_size
            )
        )
        if queries.isEmpty():
            break
        historical = materialize(
            Lookup(queries.select(*_CELL_KEY).distinct()).join(
                historical, _CELL_KEY, "left_semi", stored=True
            )
        )
    matches = (
        _select_top_matches(candidates, vectors, count)
        .join(distinct_queries.select(*dedup_key, "seq"), _DEAL_KEY)
        .drop("seq")
    )
    return (
        Lookup(matches)
        .join(recent.select(*dedup_key, "seq"), dedup_key, stored=True)
        .select(*_PAIR_KEY, "rank", "similarity")
    )


def _build_term_vectors(deals: DataFrame) -> DataFrame:
    """Compute each deal's ``norm`` and, for words in multiple deals, its ``weights`` and ``terms`` (rarest first).

    Each term holds its squared IDF weight and ``tail``, the suffix sum of squared weights starting at that term.
    """
    deals = materialize(
        deals.select(
            *_DEAL_KEY,
            "tipo",
            "date",
            array_distinct(tokenize_words("title")).alias("words"),
        )
    )
    deal_words = deals.withColumn("word", explode("words")).drop("words")
    idf_squared = F.pow(ln(deals.select(F.count("*")).scalar() / col("holders")), 2)
    word_stats = (
        deal_words.groupBy("word")
        .agg(F.count("*").alias("holders"))
        .withColumn("square", idf_squared)
    )
    shared_terms = collect_list(
        when(col("holders") > 1, struct("square", "word", "tail"))
    )
    return (
        Lookup(word_stats.filter(col("square") > 0))
        .join(deal_words, ["word"], stored=True)
        .withColumn(
            "tail",
            F.sum("square").over(
                Window.partitionBy(*_DEAL_KEY).orderBy("square", "word")
            ),
        )
        .groupBy(*_DEAL_KEY, "tipo", "date")
        .agg(
            sort_array(shared_terms, asc=False).alias("terms"),
            sqrt(F.max("tail")).alias("norm"),
        )
        .withColumn(
            "weights",
            map_from_arrays("terms.word", transform("terms.square", lambda x: sqrt(x))),
        )
        .withColumn("wording", md5(concat_ws(" ", "terms.word", "norm")))
    )


def _split_cells(deals: DataFrame) -> DataFrame:
    """Explode each deal into one child cell per remaining term. ``reach`` upper-bounds its dot product in that cell."""
    remaining_words = size("terms") - col("place") - 1
    return deals.select("*", posexplode("terms").alias("place", "term")).select(
        *_DEAL_KEY,
        "tipo",
        "norm",
        xxhash64("cell", "term.word").alias("cell"),
        (col("shared") + col("term.square")).alias("shared"),
        (col("shared") + col("term.tail")).alias("reach"),
        remaining_words.alias("words_left"),
        F.slice("terms", col("place") + 2, remaining_words).alias("terms"),
    )


def _summarize_cells(cell_index: DataFrame, count: int) -> DataFrame:
    lowest_norm_deals = top_n_per_key(
        cell_index, _CELL_KEY, ["match_norm", "match_seq"], count
    )
    summaries = lowest_norm_deals.groupBy(*_CELL_KEY).agg(
        collect_list("match_seq").alias("leaders"),
        F.max("match_norm").alias("leader_norm"),
    )
    return summaries.join(
        cell_index.groupBy(*_CELL_KEY).agg(F.count("*").alias("deals")), _CELL_KEY
    )


def _prune_searches(
    searches: DataFrame, top_matches: DataFrame, count: int, quality: float
) -> DataFrame:
    thresholds = top_matches.filter(col("rank") == count).select(
        *_DEAL_KEY, (col("similarity") / quality).alias("floor")
    )
    incomplete_searches = searches.filter(col("deals") > count)
    return incomplete_searches.join(thresholds, _DEAL_KEY).filter(
        _could_exceed_threshold(col("reach"), "leader_norm")
    )


def _search_exhaustively(
    searches: DataFrame, cell_index: DataFrame, tile_size: int
) -> DataFrame:
    pairs = salted_join(
        searches.select(*_CELL_KEY, "seq", "norm", "reach", "floor"),
        cell_index,
        _CELL_KEY,
        "inner",
        tile_size,
    )
    return pairs.filter(
        _could_exceed_threshold(least("reach", "match_reach"), "match_norm")
    ).select(*_PAIR_KEY)


def _could_exceed_threshold(max_dot_product: Column, other_norm_col: str) -> Column:
    # The tolerance prevents floating-point error from turning large numbers of exact ties into candidates.
    return max_dot_product / (col("norm") * col(other_norm_col)) > col("floor") * (
        1 + 1e-12
    )


def _select_top_matches(pairs: DataFrame, vectors: Lookup, count: int) -> DataFrame:
    """Score ``pairs`` by cosine similarity of their full vectors and keep the top ``count`` per recent deal."""
    pair_vectors = vectors.join_ends(
        pairs.distinct().toDF("sector_id", "a", "b"),
        "seq",
        ["weights", "norm"],
        ["sector_id"],
    )
    products = map_zip_with(
        "weights_a", "weights_b", lambda _, a, b: coalesce(a * b, lit(0.0))
    )
    dot_product = aggregate(map_values(products), lit(0.0), lambda acc, x: acc + x)
    cosine = least(dot_product / (col("norm_a") * col("norm_b")), lit(1.0))
    scored = pair_vectors.select("sector_id", "a", "b", cosine).toDF(
        *_PAIR_KEY, "similarity"
    )
    return top_n_per_key(scored, _DEAL_KEY, [desc("similarity"), "match_seq"], count)
