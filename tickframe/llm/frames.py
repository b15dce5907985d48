"""Helpers for passing input columns through an operator and identifying rows that have no unique key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

NULL_ID_RANK = 2**63 - 1
DOC_KEYS = ("doc_rank", "text_hash")

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class AliasedFrame:
    """A DataFrame whose columns have internal aliases, to avoid collisions with an operator's intermediate columns."""

    rows: DataFrame
    names: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame) -> AliasedFrame:
        return cls(
            df.toDF(*(f"carried_{index}" for index in range(len(df.columns)))),
            tuple(df.columns),
        )

    def private(self, name: str) -> str:
        for original, alias in zip(self.names, self.rows.columns):
            if original.lower() == name.lower():
                return alias
        raise ValueError(f"the table has no column {name}")

    def __getitem__(self, name: str) -> Column:
        return col(self.private(name))

    def identified(self) -> DataFrame:
        """Add the ``DOC_KEYS`` columns, which are never null. Documents with a null id rank last."""
        rank = coalesce(self["doc_id"].cast("long"), lit(NULL_ID_RANK))
        return self.rows.withColumns(
            {"doc_rank": rank, "text_hash": xxhash64(self["text"])}
        )

    def release(
        self, rows: DataFrame, *result_names: str, **result_exprs: Column
    ) -> DataFrame:
        """Restore the input column names and append the results, which replace input columns of the same name."""
        results = {**{name: col(name) for name in result_names}, **result_exprs}
        canonical_names = {name.lower(): name for name in results}
        names = [canonical_names.get(name.lower(), name) for name in self.names]
        restored = [
            results.get(name, col(alias)).alias(name)
            for name, alias in zip(names, self.rows.columns)
        ]
        return rows.select(
            *restored,
            *(
                column.alias(name)
                for name, column in results.items()
                if name not in names
            ),
        )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, which Catalyst does not inline into later filters or lambdas."""
    return rows.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")
