"""Places in long texts and lists, as column expressions.

Counting characters from the start of a text, or copying a list for each of its
elements, takes time that grows with the square of the length. These expressions
work in blocks instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 4096


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas inside refer to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def starts(lengths: Column) -> Column:
    """For each of some consecutive parts, given their lengths, the sum of those before it."""
    def in_blocks(numbers: Column) -> Column:
        # The cube root balances the sums within blocks and over blocks.
        size = F.ceil(F.cbrt(F.size(numbers))).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.size(numbers) - 1, size),
                             lambda first: F.slice(numbers, first + 1, size))
        return let(blocks, lambda found: let(F.transform(found, _sum), lambda sums: F.flatten(F.transform(
            found, lambda block, i: let(_sum(F.slice(sums, F.lit(1), i)), lambda before: F.transform(
                block, lambda _, j: before + _sum(F.slice(block, F.lit(1), j))))))))

    return let(lengths, lambda numbers: F.when(F.size(numbers) > 0, in_blocks(numbers))
               .when(F.size(numbers) == 0, F.expr("cast(array() AS array<int>)")))


def blocks_of(text: Column) -> Column:
    """The text in blocks of BLOCK characters, for ``part``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def part(blocks: Column, start: Column, length: Column) -> Column:
    """``length`` characters from ``start`` (from 0) of a text given as ``blocks_of``."""
    first = F.floor(start / BLOCK).cast("int")
    last = F.floor((start + length) / BLOCK).cast("int")
    return F.substring(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""), start % BLOCK + 1, length)
