"""Near-duplicate detection with SimHash and a hierarchical index in Gray code order.

Distinct fingerprints are range-partitioned into pages by Gray rank. The top-level index holds one
masked bit pattern per page and routes each fingerprint to the pages that may contain a neighbour,
where it probes the page's local index. Only fingerprints are shuffled, and identical ones are
deduplicated before the search.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, bit_or, coalesce, col, spark_partition_id

from holdfast.llm import arrays
from holdfast.llm.components import connected_components, merge_roots
from holdfast.llm.frames import (
    document_key,
    look_up,
    map_texts,
    num_partitions_for,
    temp_column_name,
)
from holdfast.llm.gray_index import GrayIndex, gray_rank
from holdfast.llm.words import Words
from holdfast.operators.joins import broadcast_if_small, anti_join_keys
from holdfast.runtime import checkpoint

_SEED = 42
# Bounds the size of the broadcast top-level index. Past this limit, pages grow larger instead.
_MAX_PAGES = 1 << 16


def simhash(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the ``text`` column.

    A bit is set if it is set in the XXH64 hashes of more than half of the shingles, counting
    duplicates, after ASCII lowercasing. A text with fewer than ``shingle_words`` words is treated
    as a single shingle, and a text with no words has fingerprint zero.
    """
    return map_texts(
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words)), "long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    page_size: int = 1 << 15,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. All texts without words form one group. Duplicate rows
    get identical results. ``component_id`` is null only if every id in the group is null. Texts
    may be of any length, and empty input produces empty output.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, page_size)
    return groups.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    page_size: int = 1 << 15,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest id."""
    key_col = temp_column_name()
    groups = _assign_groups(docs, shingle_words, max_distance, page_size)
    key_counts = groups.groupBy(
        "key", (col("key") == col("first")).alias("is_first")
    ).count()
    duplicates = checkpoint(key_counts.filter(~col("is_first") | (col("count") > 1)))
    keyed = docs.withColumn(key_col, document_key("text"))
    result = anti_join_keys(keyed, duplicates.select("key").toDF(key_col))
    # Only group representatives whose own key is duplicated need the dropDuplicates shuffle.
    if not (
        repeated_keys := duplicates.filter("is_first").select("key").toDF(key_col)
    ).isEmpty():
        deduped = keyed.join(
            broadcast_if_small(repeated_keys) or repeated_keys, key_col, "semi"
        ).dropDuplicates([key_col])
        result = result.unionByName(deduped)
    return result.drop(key_col)


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Return edges (``left``, ``right``) that connect fingerprints within ``max_distance`` bits.

    The ``fingerprint`` values must be distinct. Each search emits a spanning forest instead of all
    matching pairs, which yields the same connected components.
    """
    n_pages = min(num_partitions_for(fingerprints.count(), page_size), _MAX_PAGES)
    # Range boundaries are sampled, so checkpoint to give both consumers the same partitioning.
    paged = checkpoint(
        fingerprints.select("fingerprint", gray_rank(col("fingerprint")).alias("rank"))
        .repartitionByRange(n_pages, "rank")
        .sortWithinPartitions("rank")
        .select(spark_partition_id().alias("page"), "fingerprint")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for probe in itertools.chain.from_iterable(
            batch.to_struct_array() for batch in batches
        ):
            queries = probe["fingerprints"].values.to_numpy().view(np.uint64)
            # A page's self-probe sorts first and contains all of its fingerprints.
            is_self_probe = probe["origin"] == probe["page"]
            if is_self_probe:
                indexed, index = queries, GrayIndex(queries)
            nodes = (
                indexed if is_self_probe else np.concatenate([indexed, queries])
            ).view(np.int64)
            upper_bound = np.arange(len(indexed)) if is_self_probe else len(indexed)
            roots = np.arange(len(nodes))
            for query_idx, match_idx in index.search(
                queries, max_distance, upper_bound
            ):
                roots = merge_roots(
                    roots, match_idx, query_idx + len(nodes) - len(queries)
                )
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"left": nodes[roots[non_roots]], "right": nodes[non_roots]}
            )

    probes = _candidate_page_probes(paged, max_distance).repartition(n_pages, "page")
    return probes.sortWithinPartitions("page", "origin").mapInArrow(
        find_edges, "left long, right long"
    )


def _candidate_page_probes(paged: DataFrame, max_distance: int) -> DataFrame:
    """Route ``fingerprints`` to each ``page`` <= their ``origin`` that may contain a neighbour."""
    page_stats = paged.groupBy("page").agg(
        bit_and("fingerprint"), bit_or("fingerprint")
    )
    page_ids, and_bits, or_bits = (
        c.to_numpy() for c in page_stats.toArrow().sort_by("page").columns
    )
    page_index = paged.sparkSession.sparkContext.broadcast(
        (page_ids, and_bits.view(np.uint64), ~(and_bits ^ or_bits).view(np.uint64))
    )

    def route_to_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        partition = pa.concat_batches(batches)
        pages, patterns, masks = page_index.value
        origin = partition["page"][0]
        values = partition["fingerprint"].to_numpy()
        upper_bound = np.searchsorted(pages, origin.as_py(), "right")
        matches = GrayIndex(patterns, masks).search(
            values.view(np.uint64), max_distance, upper_bound
        )
        routes = pa.concat_tables(
            pa.table({"page": pages[page_idx], "fingerprint": values[query_idx]})
            for query_idx, page_idx in matches
        )
        # Single-threaded aggregation preserves Gray order within each list.
        probes = routes.group_by("page", use_threads=False).aggregate(
            [("fingerprint", "list")]
        )
        probes = probes.rename_columns({"fingerprint_list": "fingerprints"})
        yield from probes.append_column(
            "origin", pa.repeat(origin, len(probes))
        ).to_batches()

    return paged.mapInArrow(
        route_to_pages, "page int, fingerprints array<long>, origin int"
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and the minimum key of its group (``first``)."""
    fingerprinted = checkpoint(
        docs.select(
            document_key("text").alias("key"),
            simhash(shingle_words).alias("fingerprint"),
        )
    )
    distinct = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components = connected_components(
        link_similar_fingerprints(distinct, max_distance, page_size)
    )
    assigned = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    assigned = checkpoint(
        assigned.withColumn("component", coalesce("component", "fingerprint"))
    )
    min_keys = assigned.groupBy("component").agg(F.min("key").alias("first"))
    groups = look_up(
        assigned.drop("key"), min_keys, ["component"], spread_by="fingerprint"
    )
    return look_up(
        fingerprinted, groups.drop("component"), ["fingerprint"], spread_by="key"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(texts, lower=True)
    n_shingles = np.maximum(
        words.lengths - shingle_words + 1, np.minimum(words.lengths, 1)
    )
    row_idx = arrays.lengths_to_segment_ids(n_shingles)
    starts = arrays.concat_ranges(words.offsets[:-1], n_shingles)
    lengths = np.minimum(words.lengths, shingle_words)[row_idx]
    word_bytes = words.vocabulary.cast(pa.binary()).take(
        words.codes[arrays.concat_ranges(starts, lengths)]
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(arrays.lengths_to_offsets(lengths), word_bytes), b" "
    )
    shingles = joined.to_numpy(zero_copy_only=False)
    digests = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED))
    hashes = np.fromiter(digests, "<u8", len(starts))

    byte_to_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    bit_counts = [
        np.bincount(row_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1)
        .view("<i8")
        .ravel()
    )
