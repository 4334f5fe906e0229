"""Mine hard negatives for contrastive training using exact integer inner products of quantized vectors.

Scores are computed with lookup tables (the Method of Four Russians). For every eight dimensions, an anchor gets a table
of the 256 subset sums of its components. Candidates are stored as bit planes, each packed into one byte per eight
dimensions. Each byte indexes a subset sum, and adding the per-plane sums, shifted by bit position, gives the score.

Anchors and candidates are hash-partitioned into blocks. Each pair of an anchor block and a candidate block forms a
tile, which emits only its top-k rows per anchor and score band. The first search finds the positives within each label.
Their scores define the score bands for the second search, which finds the negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemesh.llm.arrays import Ragged, concat_ranges
from tastemesh.llm.frames import stored
from tastemesh.operators.joins import lookup_table
from tastemesh.operators.ranking import top_k
from tastemesh.settings import SHUFFLE_PARTITIONS

# Inner products cannot overflow int64 when both squared norms are below this limit.
_MAX_SQUARED_NORM = 2.0**62
_ANCHORS_PER_TABLE = 64
_CANDIDATES_PER_LOOKUP = 1024
_MIN_BLOCK_ROWS = 2048

_SEARCH_RESULT_SCHEMA = "anchor_id long, band long, vec_id long, score long"


@dataclass(frozen=True)
class MiningRule:
    """Configuration for hard negative mining.

    Each component x is quantized to floor(`scale` * x). Rows are ranked by descending score, with ties broken by the
    lower id.

    An anchor's positives are the top `positives` other rows with the same label. For each positive, the negatives are
    the top `negatives` rows with a different label that score between `min_percent` and `max_percent` of its score:
    close enough to be hard, but not so close that they are likely mislabelled. `block_rows` limits the size of both
    sides of a tile and does not affect the result.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    block_rows: int = 32_768

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise ValueError(
                "positives and negatives must be at least 1, and the percentages ascend within 0 to 100"
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, rule: MiningRule = MiningRule()
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from `vec_id, embedding, label` rows.

    Returns `anchor_id, positive_id, rank, negative_id, positive_score, negative_score`.

    A row is dropped if its id, label or vector is null, if any component is null or non-finite, or if the quantized
    vector has a norm of 2**31 or more, since its scores could overflow int64. Vectors with fewer dimensions are
    zero-padded. Rows are deduplicated by id, keeping the lowest label and then the lowest vector. Anchors without
    positives and positives without negatives produce no output rows.
    """
    vectors = stored(_quantize_embeddings(embeddings, is_anchor, rule.scale))
    anchors = vectors.where("is_anchor")
    int64_info = np.iinfo(np.int64)
    full_range = F.array(
        _build_score_band(F.lit(0), F.lit(int64_info.min), F.lit(int64_info.max))
    )
    positives = _search_top_k(
        anchors.withColumn("bands", full_range),
        vectors,
        True,
        rule.positives,
        rule.block_rows,
    )
    positives = stored(
        positives.selectExpr("anchor_id", "vec_id AS band", "score AS positive_score")
    )

    one_pct = F.col("positive_score").cast("decimal(19, 0)") / 100
    band = _build_score_band(
        F.col("band"),
        F.ceil(rule.min_percent * one_pct),
        F.floor(rule.max_percent * one_pct),
    )
    bands = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(band).alias("bands")
    )
    negatives = _search_top_k(
        anchors.join(bands, "vec_id"), vectors, False, rule.negatives, rule.block_rows
    )
    return negatives.join(positives, ["anchor_id", "band"]).select(
        "anchor_id",
        F.col("band").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def to_bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Pack vectors into bytes indexed by (plane, 8-dimension group, row). Plane 0 is the two's complement sign bit."""
    magnitude_bits = int(np.maximum(vectors, ~vectors).max(initial=0)).bit_length()
    planes = (
        (vectors >> bit & 1).astype(np.uint8) for bit in range(magnitude_bits, -1, -1)
    )
    return np.stack(
        [np.packbits(plane, axis=1, bitorder="little").T for plane in planes]
    )


def build_subset_sum_tables(anchors: np.ndarray) -> np.ndarray:
    """Build tables indexed by (8-dimension group, byte, anchor) that sum the components selected by the byte's bits."""
    components = anchors.T.reshape(-1, 8, len(anchors))
    tables = np.zeros((len(components), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        tables[:, 1 << bit : 2 << bit] = (
            tables[:, : 1 << bit] + components[:, bit, None]
        )
    return tables


def look_up_scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return inner products indexed by (anchor, candidate).

    Results that fit the dtype of `tables` are exact, even if an intermediate sum overflows.
    """
    scores = np.zeros((planes.shape[2], tables.shape[2]), tables.dtype)
    for start in range(0, len(scores), _CANDIDATES_PER_LOOKUP):
        chunk = slice(start, start + _CANDIDATES_PER_LOOKUP)
        acc = scores[chunk]
        for plane_idx, plane in enumerate(planes[:, :, chunk]):
            acc <<= 1
            for table, packed in zip(tables, plane):
                (np.add if plane_idx else np.subtract)(
                    acc, table.take(packed, axis=0), out=acc
                )
    return np.ascontiguousarray(scores.T)


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    df = embeddings.select(
        F.col("vec_id").cast("long"),
        "label",
        scaled.alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    # Null, NaN and infinity all fail this comparison.
    has_valid_norm = (
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
        < _MAX_SQUARED_NORM
    )
    df = df.where(F.isnotnull("vec_id") & F.isnotnull("label") & has_valid_norm)
    row = F.struct(
        F.col("label"),
        F.transform("vector", lambda x: F.floor(x)).alias("vector"),
        "is_anchor",
    )
    return df.groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*")


def _build_score_band(band_id: Column, min_score: Column, max_score: Column) -> Column:
    return F.array(*(value.cast("long") for value in (band_id, min_score, max_score)))


def _search_top_k(
    anchors: DataFrame, vectors: DataFrame, same_label: bool, k: int, block_rows: int
) -> DataFrame:
    """Return the top `k` rows in each of an anchor's score `bands`, as `anchor_id, band, vec_id, score, rank`.

    Rows are only compared within a hash bucket (`pool`). With `same_label`, labels are hashed into roughly one pool per
    `block_rows` rows, and at least one per shuffle partition. Otherwise all rows share a single pool.
    """
    num_partitions = SHUFFLE_PARTITIONS.of(vectors)
    num_pools = max(num_partitions, vectors.count() // block_rows) if same_label else 1
    pool = F.pmod(F.xxhash64("label"), F.lit(num_pools)).alias("pool")
    row_count = F.count("*")
    min_blocks = F.least(F.ceil(row_count / _MIN_BLOCK_ROWS), F.lit(num_partitions))
    block_counts = vectors.groupBy(pool).agg(
        F.ceil(F.count_if("is_anchor") / block_rows).alias("anchor_blocks"),
        F.greatest(F.ceil(row_count / block_rows), min_blocks).alias(
            "candidate_blocks"
        ),
    )
    block_counts = lookup_table(block_counts.where("anchor_blocks > 0"))

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str) -> GroupedData:
        tiled = df.withColumn("pool", pool).join(block_counts, "pool")
        tiled = tiled.withColumn(
            hash_col, F.pmod(F.xxhash64("vec_id"), F.col(f"{hash_col}s"))
        )
        tiled = tiled.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        )
        key = ["pool", "anchor_block", "candidate_block"]
        return (
            tiled.select(*key, F.struct(*df.columns).alias("row"))
            .repartition(num_partitions, *key)
            .groupBy(*key)
        )

    def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        batches = (
            pa.RecordBatch.from_struct_array(table["row"].combine_chunks())
            for table in (left, right)
        )
        matches = np.concatenate(
            [np.empty((0, 4), np.int64), *_top_k_in_tile(*batches, same_label, k)]
        )
        return pa.table(list(matches.T), names=["anchor_id", "band", "vec_id", "score"])

    tiles = group_by_tile(anchors, "anchor_block", "candidate_block").cogroup(
        group_by_tile(vectors, "candidate_block", "anchor_block")
    )
    return top_k(
        tiles.applyInArrow(search_tile, _SEARCH_RESULT_SCHEMA),
        ["anchor_id", "band"],
        [F.desc("score"), "vec_id"],
        k,
    )


def _top_k_in_tile(
    anchors: pa.RecordBatch, candidates: pa.RecordBatch, same_label: bool, k: int
) -> Iterator[np.ndarray]:
    if not (len(anchors) and len(candidates)):
        return
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    labels = (
        pa.concat_arrays([candidates["label"], anchors["label"]])
        .dictionary_encode()
        .indices.to_numpy()
    )
    anchor_rows = zip(
        anchors["vec_id"].to_pylist(), labels[len(ids) :], anchors["bands"].to_pylist()
    )
    for (anchor_id, label, bands), scores in zip(
        anchor_rows, _compute_scores(anchors["vector"], candidates["vector"])
    ):
        eligible = ((labels[: len(ids)] == label) == same_label) & (ids != anchor_id)
        eligible = np.flatnonzero(
            eligible & (scores >= min(min_score for _, min_score, _ in bands))
        )
        eligible_scores, matches = scores[eligible].astype(np.int64), []
        for band_id, min_score, max_score in bands:
            in_band = np.flatnonzero(
                (eligible_scores >= min_score) & (eligible_scores <= max_score)
            )
            if len(in_band) > k:
                in_band = in_band[
                    eligible_scores[in_band]
                    >= np.partition(eligible_scores[in_band], -k)[-k]
                ]
            top_indices = in_band[
                np.argsort(-eligible_scores[in_band], kind="stable")[:k]
            ]
            matches += [
                (anchor_id, band_id, ids[eligible[idx]], eligible_scores[idx])
                for idx in top_indices
            ]
        yield np.array(matches, np.int64).reshape(-1, 4)


def _compute_scores(
    anchor_vectors: pa.Array, candidate_vectors: pa.Array
) -> Iterator[np.ndarray]:
    """Yield each anchor's scores against all candidates, using int32 when the vector norms guarantee they fit."""
    ragged_arrays = [
        Ragged.of_lists(vectors) for vectors in (anchor_vectors, candidate_vectors)
    ]
    width = 8 * -(-max(1, min(ragged.lengths.max() for ragged in ragged_arrays)) // 8)
    anchors, candidates = (_as_matrix(ragged, width) for ragged in ragged_arrays)
    score_bound = (
        np.linalg.norm(anchors, axis=1).max() * np.linalg.norm(candidates, axis=1).max()
    )
    anchors = anchors.astype(np.int32 if score_bound < 2**30 else np.int64)
    planes = to_bit_planes(candidates)
    for start in range(0, len(anchors), _ANCHORS_PER_TABLE):
        yield from look_up_scores(
            build_subset_sum_tables(anchors[start : start + _ANCHORS_PER_TABLE]), planes
        )


def _as_matrix(vectors: Ragged, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to `width`. Truncated components would only multiply the other side's padding."""
    lengths = np.minimum(vectors.lengths, width)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.values[
        concat_ranges(vectors.offsets[:-1], lengths)
    ]
    return matrix
