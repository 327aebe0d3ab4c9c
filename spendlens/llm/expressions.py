"""Column expressions for text and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of `pattern`; by default, tokens separated by ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Expressions inside a higher-order function's lambda are re-evaluated for every element, and the
    optimiser inlines even named columns there. Binding the value to a lambda argument avoids this.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. `combine` must be associative, with 0 as its identity.

    The stride doubles on each pass (Hillis-Steele scan), for O(n log n) work. Appending to an
    accumulator array would copy it n times.
    """

    def scan_step(totals: Column, stride: Column) -> Column:
        def combine_with_preceding(total: Column, index: Column) -> Column:
            return combine(total, F.coalesce(F.get(totals, index - stride), F.lit(0)))

        return F.transform(totals, combine_with_preceding)

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(
            F.transform(exponents, lambda p: F.pow(2, p).cast("int")), values, scan_step
        )

    return let(numbers, scan)


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers; return 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
