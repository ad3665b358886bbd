"""Group spelling variants by mapping each word to a much more frequent word at edit distance 1."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from sector_signals.llm.documents import eager_shuffle_cleanup, skew_join
from sector_signals.llm.trie_frontier import near_words
from sector_signals.scaling.graphs import symmetrize_edges
from sector_signals.sources.scratch import ScratchTable, frees_scratch, materialize

# Regex character class covering ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 5


def word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each maximal run of at least ``min_length`` letters, lowercasing A-Z.

    Null and empty texts produce no rows, long texts are not truncated, and duplicate input rows are not deduplicated.
    """
    tokens = regexp_extract_all("text", lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0)
    token = col("word")
    is_ascii = octet_length(token) == length(token)
    # ``translate`` is slower than ``lower`` but leaves accented uppercase letters unchanged.
    lowercased = when(is_ascii, lower(token)).otherwise(
        translate(token, ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", explode(tokens).alias("word")).withColumn(
        "word", lowercased
    )


@frees_scratch
def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 3,
    dominance: float = 2,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` >= ``min_count``.

    ``n_near`` is the number of neighbours at edit distance 1 (one code point inserted, deleted or substituted). The
    most frequent neighbour, with ties going to the smallest word, becomes the canonical ``form`` if its count
    ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the last word in the chain
    of forms and identifies the group.

    Only the ``word`` column is read. Null and empty words are dropped, long words are compared without truncation,
    and empty input produces empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, or forms could lead in a circle."
        )
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    with eager_shuffle_cleanup(occurrences.sparkSession):
        words = materialize(word_counts.filter(col("n") >= min_count)).filter(
            length("word") >= max(min_length, 1)
        )

    top_neighbour = F.min(struct((-col("b.n")).alias("rarity"), "b.word", "b.n")).alias(
        "best"
    )
    neighbours = (
        symmetrize_edges(near_words(words))
        .groupBy(col("a.word").alias("word"))
        .agg(count("*").alias("n_near"), top_neighbour)
    )
    canonical_form = when(col("best.n") >= col("n") * dominance, col("best"))
    word_forms = materialize(
        words.join(neighbours, "word", "left").select(
            "word",
            canonical_form["word"].alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            canonical_form["n"].alias("form_n"),
        )
    )
    with_roots = word_forms.join(_resolve_root_forms(word_forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _resolve_root_forms(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form by pointer jumping, doubling the hops on each iteration."""
    variants = word_forms.filter(col("form").isNotNull())
    pointers = ScratchTable(
        variants.select("word", col("form").alias("root"), lit(True).alias("moved"))
    )
    while not (active := pointers.rows.filter("moved")).isEmpty():
        next_hops = pointers.rows.select(
            col("word").alias("root"), col("root").alias("further")
        )
        updated = skew_join(active, next_hops, ["root"], "left").select(
            "word",
            coalesce("further", "root").alias("root"),
            col("further").isNotNull().alias("moved"),
        )
        previous_pointers = pointers
        pointers = ScratchTable(updated.union(pointers.rows.filter("NOT moved")))
        previous_pointers.free()
    return pointers.rows.drop("moved")
