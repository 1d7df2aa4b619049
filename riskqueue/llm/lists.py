"""Array column expressions that stay efficient on very large arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

_SCAN_CHUNK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def exclusive_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix scan of an int array under `combine`, starting from 0.

    Appending to an array copies it, so the scan runs in chunks to avoid quadratic cost.
    """

    def scan_chunk(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
            lambda acc: F.slice(acc, 1, size(acc) - 1),
        )

    def split_into_chunks(values: Column) -> Column:
        n_chunks = ceil(size(values) / _SCAN_CHUNK_SIZE).cast("int")
        return transform(
            indices(n_chunks),
            lambda i: F.slice(values, i * _SCAN_CHUNK_SIZE + 1, _SCAN_CHUNK_SIZE),
        )

    def scan_all_chunks(chunks: Column) -> Column:
        chunk_totals = transform(
            chunks, lambda chunk: aggregate(chunk, lit(0), combine)
        )
        return let(
            scan_chunk(chunk_totals, lit(0)),
            lambda initial_values: flatten(
                zip_with(chunks, initial_values, scan_chunk)
            ),
        )

    return let(let(numbers, split_into_chunks), scan_all_chunks)
