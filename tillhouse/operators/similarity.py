"""Top-k search by inner product: a table of questions against a table of documents.

No pair of question and document ever becomes a row. Each task multiplies a chunk of documents
by a block of questions and passes on only its best k per question, so documents are read once
and vectors are not shuffled.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tillhouse.session import checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUESTIONS_PER_BLOCK = 2048

_DOCUMENTS_PER_CHUNK = 4096
_DOCUMENTS_PER_SHARD = 100_000
_MERGE_BUCKETS = 256

# Matrix products round differently from one position to the next, but by far less than this.
_ROUNDING_MARGIN = 1e-9

PairingFunction = Callable[[pa.Table, pa.Table], Iterable[tuple[pa.Table, pa.Table]]]


def finite_vectors(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The rows whose ``embedding`` is wholly finite, and those embeddings as a matrix."""
    values = (
        pc.list_flatten(rows["embedding"])
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
    )
    matrix = values.reshape(len(rows), values.size // max(len(rows), 1))
    is_finite = np.isfinite(matrix).all(axis=1)
    return (
        (rows, matrix)
        if is_finite.all()
        else (rows.filter(is_finite), matrix[is_finite])
    )


@dataclass(frozen=True)
class SearchConfig:
    """What to look for.

    The best ``k`` documents by score, then by the ``ties`` columns ascending. With ``encode``,
    documents bring ``text`` instead of ``embedding``, and their vectors never leave the task.
    ``pairing`` can narrow which of a task's questions meet which of its documents.
    """

    k: int
    ties: Sequence[str] = ("doc_id",)
    encode: Callable[[pa.Array], pa.Array] | None = None
    pairing: PairingFunction | None = None

    def best_hits(
        self, questions: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> list[pa.Table]:
        """One table with each question's best hits among the batches, or none without hits."""
        best = []
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENTS_PER_CHUNK):
                chunk = self.with_vectors(
                    pa.table(batch.slice(start, _DOCUMENTS_PER_CHUNK))
                )
                parts = (
                    self.pairing(questions, chunk)
                    if self.pairing
                    else [(questions, chunk)]
                )
                best += [hits for part in parts for hits in self._hits(*part)]
                best = best and [self._keep_best(pa.concat_tables(best))]
        return best

    def with_vectors(self, documents: pa.Table) -> pa.Table:
        """The documents with their ``embedding``."""
        if self.encode is None:
            return documents
        return documents.append_column("embedding", self.encode(documents["text"]))

    def _hits(self, questions: pa.Table, documents: pa.Table) -> Iterator[pa.Table]:
        """Shortlist by matrix product, then score in a fixed order so equal vectors tie exactly."""
        questions, asked = finite_vectors(questions)
        documents, stored = finite_vectors(documents)
        if not len(asked) or not len(stored):
            return
        rough = asked @ stored.T
        kth = -min(self.k, len(stored))
        margin = _ROUNDING_MARGIN * np.abs(asked).sum(axis=1) * np.abs(stored).max()
        floor = np.partition(rough, kth, axis=1)[:, kth] - margin
        question_rows, document_rows = np.nonzero(rough >= floor[:, None])
        scores = np.zeros(len(question_rows))
        for axis in range(asked.shape[1]):
            scores += asked[question_rows, axis] * stored[document_rows, axis]

        tie_places = np.argsort(
            pc.sort_indices(documents, self._tie_order()).to_numpy()
        )
        order = np.lexsort((tie_places[document_rows], -scores, question_rows))
        kept = order[self._is_among_first(question_rows[order])]
        yield (
            documents.drop_columns("embedding")
            .take(document_rows[kept])
            .append_column(
                "question_id", questions["question_id"].take(question_rows[kept])
            )
            .append_column("score", pa.array(scores[kept]))
        )

    def _keep_best(self, hits: pa.Table) -> pa.Table:
        order = [
            ("question_id", "ascending"),
            ("score", "descending"),
            *self._tie_order(),
        ]
        hits = hits.sort_by(order)
        return hits.filter(self._is_among_first(hits["question_id"].to_numpy()))

    def _tie_order(self) -> list[tuple[str, str]]:
        return [(name, "ascending") for name in self.ties]

    def _is_among_first(self, sorted_keys: np.ndarray) -> np.ndarray:
        return (
            np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
            < self.k
        )


def filter_by_dimensions(rows: DataFrame, dimensions: int) -> DataFrame:
    """The rows that have an ``embedding`` of the expected size."""
    return rows.filter(array_size("embedding") == dimensions)


def find_nearest_neighbors(
    questions: DataFrame,
    documents: DataFrame,
    search: SearchConfig,
    questions_per_block: int = QUESTIONS_PER_BLOCK,
) -> DataFrame:
    """``question_id``, ``hit_rank``, the document's columns and ``score`` for each hit.

    Questions have a unique ``question_id`` and an ``embedding``. All embeddings must be of one
    size; those with values that are not finite take no part. The questions are broadcast if they
    fit one block. Otherwise each block of them is shuffled to each shard of the documents.
    """
    layout = documents.drop("embedding").withColumns(
        {
            "question_id": lit(None).cast(questions.schema["question_id"].dataType),
            "score": lit(None).cast("double"),
        }
    )
    block = questions.limit(questions_per_block + 1).toArrow()
    if len(block) <= questions_per_block:
        hits = _search_with_broadcast(block, documents, search, layout)
    else:
        hits = _search_in_blocks(
            questions, documents, search, layout, questions_per_block
        )

    def best(rows: DataFrame, *group: Column | str) -> DataFrame:
        best_first = Window.partitionBy(*group).orderBy(desc("score"), *search.ties)
        return rows.withColumn("hit_rank", row_number().over(best_first)).filter(
            col("hit_rank") <= search.k
        )

    # Every task reports k hits per question, so with very many tasks they merge in two steps.
    lanes = hits.withColumn("_lane", pmod(xxhash64(*search.ties), lit(_MERGE_BUCKETS)))
    return best(best(lanes, "question_id", "_lane"), "question_id").select(
        "question_id", "hit_rank", *documents.drop("embedding").columns, "score"
    )


def _search_with_broadcast(
    questions: pa.Table, documents: DataFrame, search: SearchConfig, layout: DataFrame
) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(questions)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hits in search.best_hits(shared.value, batches):
            yield from hits.to_batches()

    return documents.mapInArrow(search_partition, layout.schema)


def _search_in_blocks(
    questions: DataFrame,
    documents: DataFrame,
    search: SearchConfig,
    layout: DataFrame,
    questions_per_block: int,
) -> DataFrame:
    if search.encode is not None:
        schema = documents.withColumn(
            "embedding", lit(None).cast("array<float>")
        ).schema
        documents = documents.mapInArrow(
            lambda batches: map(search.with_vectors, batches), schema
        )
    questions = checkpoint(questions)
    documents = checkpoint(documents)
    blocks = math.ceil(questions.count() / questions_per_block)
    shards = documents.count() // _DOCUMENTS_PER_SHARD + 1
    stored_search = replace(search, encode=None)
    no_hits = layout.limit(0).toArrow()

    def one_of(count: int) -> Column:
        return pmod(F.hash(monotonically_increasing_id()), lit(count))

    def each_of(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        batches = shard.drop_columns(["_block", "_shard"]).to_batches()
        return next(iter(stored_search.best_hits(block, batches)), no_hits)

    asked = questions.withColumn("_block", one_of(blocks)).withColumn(
        "_shard", each_of(shards)
    )
    stored = documents.withColumn("_shard", one_of(shards)).withColumn(
        "_block", each_of(blocks)
    )
    cells = asked.groupBy("_block", "_shard").cogroup(
        stored.groupBy("_block", "_shard")
    )
    return cells.applyInArrow(search_cell, layout.schema)
