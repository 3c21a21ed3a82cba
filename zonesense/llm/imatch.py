"""I-Match fingerprints (Chowdhury et al. 2002) with randomised lexicons (Kolcz et al. 2004), in pure Spark SQL.

Very common terms are uninformative, and very rare ones are mostly typos, names and numbers. Each document is therefore
reduced to its distinct mid-frequency terms, which are hashed. Since a single changed term changes that hash, hashes are
also computed over random subsets of the lexicon, some of which will exclude the term.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonesense.cluster.checkpoints import materialize_as_parquet
from zonesense.cluster.frames import aggregate_by, union_by_name
from zonesense.cluster.skew import lookup
from zonesense.llm.rows import (
    ROW_KEY,
    select_with_row_key,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from zonesense.llm.scratch import ScratchDirectory

# Keep terms with a document frequency between 1 in 20 and 1 in 2,000.
IDF_BAND = (math.log(20), math.log(2000))
# Each family repeatedly halves the lexicon using successive bits from its own byte of the term hash.
# Large subsets match only for near-duplicates, while small ones measure lower levels of similarity.
FAMILIES, HALVINGS = 4, 8
MAX_BROADCAST_TERMS = 1_000_000

_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def build_lexicon(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> DataFrame:
    """Return ``(term, documents, idf)`` for terms whose IDF, ``ln(texts / documents)``, is within ``band``, inclusive.

    A term is the 64-bit hash of a lower-cased run of letters and digits. Rows are deduplicated by term set, so
    duplicates cannot push a text's terms out of the band. The band's upper bound limits the lexicon size to
    ``exp(band[1])`` times the mean number of terms per document.
    """
    term_sets = docs.select(_sorted_term_hashes().alias("terms")).distinct()
    with ScratchDirectory(docs.sparkSession) as scratch:
        # Append a null sentinel to every term set, so its count gives the total number of texts.
        exploded_terms = term_sets.selectExpr(
            "explode(array_append(terms, NULL)) AS term"
        )
        counts = scratch.store(exploded_terms.groupBy("term").count(), large=True)
        text_count = (
            counts.filter("term IS NULL")
            .selectExpr("coalesce(sum(count), 0)")
            .first()[0]
        )
        idf = F.log(F.lit(text_count) / F.col("count"))
        terms = counts.select(
            "term", F.col("count").alias("documents"), idf.alias("idf")
        )
        lexicon = materialize_as_parquet(
            terms.filter(F.col("idf").between(*band) & F.col("term").isNotNull())
        )
    return lexicon


def with_fingerprint(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``fingerprint``, an array with one hash for the full lexicon and one for each of its subsets.

    Each element hashes the text's sorted terms in that subset, or is null if there are none. Identical texts get
    identical fingerprints, regardless of id. A text with no lexicon terms falls back to all of its terms, split into
    subsets in the same way. A text with no terms at all, such as a null or empty one, uses the hash of the full text in
    every position, so it matches only exact duplicates.

    A lexicon of up to ``MAX_BROADCAST_TERMS`` terms needs no shuffle. A larger one is joined, with the same result.
    """
    size = lexicon.count()
    df = (
        _match_terms_by_hash_table(docs, lexicon, size)
        if size <= MAX_BROADCAST_TERMS
        else _match_terms_by_join(docs, lexicon)
    )
    df = df.withColumn(
        "terms",
        F.when(F.size("terms") > 0, F.col("terms")).otherwise(
            _sorted_term_hashes("row.text")
        ),
    )
    subset_columns = ["terms"]
    for level in range(HALVINGS):
        level_columns = {
            f"part_{family}_{level}": F.expr(
                f"filter({parent_column}, term -> term & {1 << 8 * family + level}L = 0)"
            )
            for family, parent_column in enumerate(
                subset_columns[-FAMILIES:] if level else subset_columns * FAMILIES
            )
        }
        df, subset_columns = df.withColumns(level_columns), [
            *subset_columns,
            *level_columns,
        ]
    hashes_expr = f"array({', '.join(f'if(size({column}) > 0, xxhash64({column}), NULL)' for column in subset_columns)})"
    fingerprint_expr = f"if(size(terms) > 0, {hashes_expr}, array_repeat(whole, {len(subset_columns)})) AS fingerprint"
    return unpack_rows(df.selectExpr("row", fingerprint_expr), ["fingerprint"])


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of matching hashes, from 0 to 1, ignoring positions where both fingerprints are null."""
    matches = F.zip_with(
        fingerprint,
        other,
        lambda a, b: F.when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b)),
    )
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.greatest(
        F.size(F.array_compact(matches)), F.lit(1)
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as colon-separated hexadecimal hashes, with an empty string for each null hash."""
    return F.array_join(
        F.transform(fingerprint, lambda subset_hash: F.lower(F.hex(subset_hash))),
        ":",
        "",
    )


def _match_terms_by_hash_table(
    docs: DataFrame, lexicon: DataFrame, size: int
) -> DataFrame:
    """Return ``row``, its text hash ``whole`` and its sorted lexicon ``terms``, using a hash table of nested arrays."""
    num_buckets = size // 2 + 1
    bucketed_terms = union_by_name(
        [
            lexicon.selectExpr(f"pmod(term, {num_buckets}) AS id", "term"),
            docs.sparkSession.range(num_buckets),
        ]
    )
    hash_table = aggregate_by(bucketed_terms, ["id"], "collect_list(term) AS cell")
    hash_table = materialize_as_parquet(
        hash_table.selectExpr(
            "sort_array(collect_list(struct(id, cell))).cell AS cells"
        )
    )
    # A lambda cannot reference a subquery, so the hash table is passed as a column. Spark inlines it, instead of
    # copying it into every row, only if each of these columns is referenced once.
    df = docs.select(
        F.struct("*"), F.xxhash64(text_or_empty()), _term_hashes(), hash_table.scalar()
    )
    matched_terms_expr = f"filter(all_terms, term -> array_contains(cells[int(pmod(term, {num_buckets}))], term))"
    return df.toDF("row", "whole", "all_terms", "cells").selectExpr(
        "row", "whole", f"sort_array({matched_terms_expr}) AS terms"
    )


def _match_terms_by_join(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    matched_terms = lookup(
        select_with_row_key(docs, F.explode(_term_hashes()).alias("term")),
        lexicon.select("term"),
        ["term"],
        "left_semi",
    )
    packed_rows = pack_rows(docs).withColumn(
        "whole", F.xxhash64(text_or_empty("row.text"))
    )
    return lookup(
        packed_rows,
        aggregate_by(matched_terms, ROW_KEY, "sort_array(collect_set(term)) AS terms"),
        ROW_KEY,
    )


def _sorted_term_hashes(name: str = "text") -> Column:
    return F.sort_array(_term_hashes(name))


def _term_hashes(name: str = "text") -> Column:
    words = F.split(F.lower(text_or_empty(name)), _TERM_SEPARATOR_PATTERN)
    return F.array_remove(
        F.array_distinct(F.transform(words, lambda word: F.xxhash64(word))),
        F.xxhash64(F.lit("")),
    )
