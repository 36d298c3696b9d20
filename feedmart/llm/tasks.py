"""Running array code over DataFrames in portions whose size does not depend on the table's."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmart.llm.arrays import chunk_slices, to_bytes, rebatch_by_key
from feedmart.session import unless_configured
from feedmart.sources.scratch import Scratch

# Working on a portion of text takes some thirty times its size. No text is ever cut.
CHUNK_BYTES = 2**20
CHUNK_ROWS = 2**12

_LOW_FOOTPRINT_CONF = {
    # Each step frees its shuffle files as soon as its result is saved.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both ends of the pipe to Python hold several batches, outside the heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
}


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Scratch]:
    """Room for a job of several steps, with settings that spare disk and memory meanwhile."""
    with unless_configured(spark, _LOW_FOOTPRINT_CONF), Scratch(
        spark, purpose
    ) as scratch:
        yield scratch


class _PickleByValue:
    """Unpickles as the value itself. Unlike plain pickling, it carries its classes along."""

    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast a model or vocabulary. Its size must not grow with the data."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def sanitize_utf8(text: Column | str) -> Column:
    """The text with null as empty, and with U+FFFD in place of bytes that are not UTF-8."""
    return coalesce(make_valid_utf8(text), lit(""))


def ddl_to_arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of a Spark schema in DDL."""
    return to_arrow_schema(StructType.fromDDL(columns))


def text_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cover the texts by portions that are small enough to work on at once."""
    yield from chunk_slices(to_bytes(texts)[1], size, CHUNK_ROWS)
    # A worker outlives its task, and should not sit on freed memory while the JVM needs it.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: str, size: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """A column function that gives ``compute`` the texts or byte strings a portion at a time."""

    def by_portion(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[part]) for part in text_chunk_slices(texts, size)]
        )

    return arrow_udf(by_portion, result_type)


def map_texts(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], Sequence], columns: str
) -> DataFrame:
    """Turn each portion of rows with a ``text`` into the arrays of any number of new rows."""
    schema = ddl_to_arrow_schema(columns)

    def by_portion(batches):
        for batch in batches:
            for part in text_chunk_slices(batch["text"]):
                yield pa.record_batch(list(compute(batch[part])), schema=schema)

    by_portion.__name__ = compute.__name__
    return rows.mapInArrow(by_portion, columns)


def map_groups(
    rows: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch], Iterable[Sequence]],
    columns: str,
) -> DataFrame:
    """Shuffle by an integer ``key``, and give ``compute`` many whole groups at a time.

    This suits millions of tiny groups, for which ``applyInArrow`` would pay one call each. The
    caller must have split the large ones.
    """
    schema = ddl_to_arrow_schema(columns)

    def by_groups(batches):
        for groups in rebatch_by_key(batches, key):
            for arrays in compute(groups):
                yield pa.record_batch(list(arrays), schema=schema)

    by_groups.__name__ = compute.__name__
    return (
        rows.repartition(key).sortWithinPartitions(key).mapInArrow(by_groups, columns)
    )
