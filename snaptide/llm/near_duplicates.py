"""Group near-duplicate documents using MinHash signatures and banded locality-sensitive hashing (LSH).

Signatures use one-permutation hashing: each shingle is hashed once, the hash selects a bin, and each bin
keeps its minimum. An empty bin copies the first non-empty bin in its own probe order (Shrivastava, "Optimal
Densification for Fast and Accurate Minwise Hashing", 2017). Documents that match on a full band share a bucket.

Candidate edges form a star per bucket: each member is compared with the most representative one, which
resolves a group of duplicates with about one edge per member. Similarity is not transitive, so buckets that
still span several components go through an exact prefix filter to find the edges that the stars missed. Every
edge is verified against the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from snaptide.llm.batches import BATCH_BYTES, add_batch_columns, chunk_by_size
from snaptide.llm.documents import (
    DOC_KEY,
    semi_join_docs,
    join_findings,
    broadcast_if_small,
    select_keyed_text,
    anti_join_docs,
)
from snaptide.llm.hashing import (
    WHITE_SPACE,
    make_translation_table,
    hash_kgrams,
    mix64,
    split_words,
)
from snaptide.llm.prefixes import parities, find_candidate_pairs
from snaptide.operators.common.graphs import find_connected_components
from snaptide.operators.common.groups import join_summary
from snaptide.workspace import CheckpointScope, materialize

_TRANSLATION_TABLE = make_translation_table(WHITE_SPACE)
_SIGNATURE_DTYPE = np.dtype("<u2")
_PAIR_SCHEMA = "centre struct<doc_id: long, version: long>, member struct<doc_id: long, version: long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings: documents match at ``percent`` Jaccard similarity or more, on shingles of ``words`` words.

    A pair with similarity s shares no bucket with probability (1 - s ** rows) ** bands. With the defaults, this
    false negative rate is 3 in a million at 0.8 and 7 in a billion at 0.85.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5

    @property
    def bins(self) -> int:
        """The number of bins in a signature."""
        return self.bands * self.rows


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates into connected components and add ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in the component, and ``kept`` is true when it equals the row's own id.

    Words are split on ASCII whitespace and compared ignoring ASCII case. A text shorter than the shingle size is
    a single shingle. Null texts and texts without words have no shingles and never match. Rows with a null id
    never match and are always kept. Rows that share an id count as one document, matched through any of its texts.
    """
    component_id = coalesce("root", "doc_id")
    return join_findings(
        docs,
        _find_duplicate_groups(docs, similarity),
        n_shingles=col("n_shingles"),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("doc_id")),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the input rows that ``group_near_duplicates`` keeps, with one arbitrary row per id and text."""
    groups_df = _find_duplicate_groups(docs, similarity)
    is_near_duplicate = col("root").isNotNull()
    is_repeated = col("count") > 1
    unique_df = anti_join_docs(
        docs,
        broadcast_if_small(
            groups_df.filter(is_near_duplicate | is_repeated).select(*DOC_KEY)
        ),
    )
    repeated_keys_df = groups_df.filter(~is_near_duplicate & is_repeated).select(
        *DOC_KEY
    )
    if repeated_keys_df.isEmpty():
        return unique_df
    return unique_df.union(
        semi_join_docs(docs, broadcast_if_small(repeated_keys_df)).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def signatures(texts: pa.Array, similarity: SimilarityConfig) -> list[list]:
    """Compute each text's distinct shingle count and MinHash signature (16 bits per bin, null if no shingles)."""
    bins = similarity.bins
    shingle_counts = []
    minhashes = []
    bin_starts = np.arange(bins, dtype=np.uint64) * (((1 << 64) - 1) // bins)
    for hashes in _hash_shingles(texts, similarity.words):
        shingle_counts.append(len(hashes))
        if not hashes.size:
            minhashes.append(None)
            continue
        min_indices = np.searchsorted(hashes, bin_starts)
        is_occupied = min_indices < np.append(min_indices[1:], len(hashes))
        occupied_bins = np.flatnonzero(is_occupied)
        empty_bins = np.flatnonzero(~is_occupied)
        min_indices[empty_bins] = min_indices[
            occupied_bins[
                _probe_order(bins)[empty_bins][:, occupied_bins].argmin(axis=1)
            ]
        ]
        minhashes.append(hashes[min_indices].astype(_SIGNATURE_DTYPE).tobytes())
    return [shingle_counts, minhashes]


def _hash_shingles(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = split_words(texts, _TRANSLATION_TABLE)
    shingles = hash_kgrams(words.hashes, shingle_size)
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start > shingle_size:
            hashes = np.sort(shingles[start : stop - shingle_size + 1])
            yield hashes[np.append(True, hashes[1:] != hashes[:-1])]
        else:
            yield hash_kgrams(words.hashes[start:stop], max(stop - start, 1))


@lru_cache
def _probe_order(bins: int) -> np.ndarray:
    """Return the priorities by which each empty bin probes the others: pseudorandom, but the same for all texts."""
    return mix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(bins, bins)


def _find_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's ``n_shingles``, row ``count`` and ``root`` (minimum id in its group, null if its own)."""
    member = struct(*DOC_KEY).alias("member")
    with CheckpointScope() as checkpoints:
        hashed_df = select_keyed_text(docs).withColumn(
            "digest", unhex(sha2("text", 256))
        )
        compute_signatures = partial(signatures, similarity=similarity)
        signatures_df = checkpoints.write(
            add_batch_columns(
                hashed_df,
                compute_signatures,
                "n_shingles long, signature binary",
                keep_text=False,
            )
        )

        # Deduplicate identical texts so that only the first of each is bucketed.
        eligible_df = signatures_df.dropna(subset=["doc_id", "signature"]).select(
            member, "digest", "signature"
        )
        representatives_df = eligible_df.groupBy("digest").agg(
            F.min("member").alias("centre"), F.min("signature").alias("signature")
        )
        exact_pairs_df = join_summary(
            eligible_df, representatives_df.drop("signature"), ["digest"]
        )
        members_df = checkpoints.write(
            _find_bucket_collisions(
                representatives_df.withColumnRenamed("centre", "member"), similarity
            )
        )

        texts = select_keyed_text(docs).select(member, "text")
        texts = texts.join(
            broadcast_if_small(members_df.select("member").distinct()),
            "member",
            "left_semi",
        )
        texts = checkpoints.write(texts.dropDuplicates(["member"]))

        star_pairs_df = _build_star_pairs(members_df)
        components_df = find_connected_components(
            _pairs_to_edges(exact_pairs_df).unionByName(
                _verify_candidates(star_pairs_df, texts, similarity)
            ),
            [],
        )
        unresolved_df = checkpoints.write(
            _get_unresolved_shingle_sets(
                star_pairs_df, components_df, texts, similarity
            )
        )
        missed_edges_df = checkpoints.write(
            _verify_candidates(
                find_candidate_pairs(unresolved_df, similarity.percent, checkpoints),
                texts,
                similarity,
            )
        )
        if not missed_edges_df.isEmpty():
            components_df = find_connected_components(
                components_df.toDF("source", "target").unionByName(missed_edges_df), []
            )
        counts_df = signatures_df.groupBy(*DOC_KEY, "n_shingles").count()
        return materialize(
            counts_df.join(
                components_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
            )
        )


def _pairs_to_edges(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.select(
        col("centre.doc_id").alias("source"), col("member.doc_id").alias("target")
    )


def _find_bucket_collisions(
    signatures_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``bucket``, ``member`` and the bucket size ``count`` for LSH buckets with more than one member.

    ``company`` is the total size of a member's colliding buckets. It is highest for the original text that the
    rest of a group was copied from.
    """
    band_bytes = similarity.rows * _SIGNATURE_DTYPE.itemsize
    bands_df = signatures_df.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    members_df = bands_df.select(bucket.alias("bucket"), "member")
    collisions_df = join_summary(
        members_df,
        members_df.groupBy("bucket").count().filter(col("count") > 1),
        ["bucket"],
    )
    return collisions_df.withColumn(
        "company", F.sum("count").over(Window.partitionBy("member"))
    )


def _build_star_pairs(members_df: DataFrame) -> DataFrame:
    """Pair each bucket's ``centre``, the member with the highest ``company``, with every other member."""
    centres_df = members_df.groupBy("bucket").agg(
        F.min(struct(-col("company"), "member")).member.alias("centre")
    )
    return join_summary(members_df, centres_df, ["bucket"]).filter(
        col("member") != col("centre")
    )


def _get_unresolved_shingle_sets(
    star_pairs_df: DataFrame,
    components_df: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the shingle hashes of members that share a bucket with another component, ignoring bucket centres."""

    def compute_shingle_sets(batch: pa.Array) -> list:
        shingle_sets = [
            hashes.view(np.int64) for hashes in _hash_shingles(batch, similarity.words)
        ]
        return [shingle_sets, list(map(parities, shingle_sets))]

    members_df = star_pairs_df.filter(col("count") > 2).join(
        components_df, col("member.doc_id") == col("node"), "left"
    )
    members_df = members_df.select(
        "bucket", "member", coalesce("root", "member.doc_id").alias("group")
    )
    split_buckets_df = (
        members_df.groupBy("bucket")
        .agg((F.min("group") < F.max("group")).alias("is_split"))
        .filter("is_split")
    )
    unresolved_df = (
        join_summary(members_df, split_buckets_df, ["bucket"], "left_semi")
        .select("member", "group")
        .distinct()
    )
    schema = "elements array<long>, parities array<long>"
    return add_batch_columns(
        unresolved_df.join(texts, "member"),
        compute_shingle_sets,
        schema,
        keep_text=False,
    )


def _verify_candidates(
    candidates_df: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges for the candidate pairs whose exact Jaccard similarity on unhashed shingles meets the threshold."""
    texts = texts.select("member", col("text").cast("binary"))
    pairs_df = candidates_df.select("centre", "member").distinct()
    text_pairs_df = pairs_df.join(texts, "member").join(
        texts.toDF("centre", "centre_text"), "centre"
    )
    return _pairs_to_edges(
        text_pairs_df.mapInArrow(
            partial(_filter_similar_pairs, similarity=similarity), _PAIR_SCHEMA
        )
    )


def _filter_similar_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    @lru_cache(2)
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(similarity.words)))) or {
            tuple(words)
        }

    def are_similar(centre_text: bytes, member_text: bytes) -> bool:
        centre_shingles = get_shingles(centre_text)
        member_shingles = get_shingles(member_text)
        overlap = len(centre_shingles & member_shingles)
        return 100 * overlap >= similarity.percent * (
            len(centre_shingles) + len(member_shingles) - overlap
        )

    for batch in batches:
        for start, stop in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
        ):
            chunk = batch.slice(start, stop - start)
            is_similar = list(
                map(
                    are_similar,
                    chunk["centre_text"].to_pylist(),
                    chunk["text"].to_pylist(),
                )
            )
            yield chunk.select(["centre", "member"]).filter(pa.array(is_similar))
