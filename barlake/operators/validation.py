"""Rule-based validation that classifies rows as clean, quarantined or unclassified."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.numeric import null_as_false

CLEAN, UNCLASSIFIED = "clean", "unclassified"


def archive_name(fault: str) -> str:
    """Return the quarantine name for a fault."""
    return f"archive_{fault}"


@dataclass(frozen=True, eq=False)
class ValidationRules:
    """A validity condition and the named fault conditions that quarantine a row.

    Conditions are evaluated independently. A row can have several faults, and a row with a null can
    match no condition; such rows are reported as unclassified rather than silently dropped.
    """

    valid: Column
    faults: Mapping[str, Column] = field(default_factory=dict)

    def clean(self, df: DataFrame) -> DataFrame:
        """Return the valid rows."""
        return df.filter(self.valid)

    def quarantines(self, df: DataFrame) -> dict[str, DataFrame]:
        """Return the rows matching each fault, keyed by quarantine name."""
        return {
            archive_name(fault): df.filter(condition)
            for fault, condition in self.faults.items()
        }

    def route(self, df: DataFrame) -> DataFrame:
        """Emit each row once per matching ``destination`` in a single pass. Supports streaming."""
        conditions = {
            CLEAN: self.valid,
            **{
                archive_name(fault): condition
                for fault, condition in self.faults.items()
            },
            UNCLASSIFIED: self.is_unclassified(),
        }
        destinations = F.array(
            [F.when(condition, name) for name, condition in conditions.items()]
        )
        routed_df = df.select(F.explode(destinations).alias("destination"), "*")
        return routed_df.filter(F.col("destination").isNotNull())

    def is_faulty(self) -> Column:
        """Return whether a row has at least one fault."""
        return null_as_false(reduce(operator.or_, self.faults.values(), F.lit(False)))

    def is_unclassified(self) -> Column:
        """Return whether a row is neither valid nor faulty."""
        return ~null_as_false(self.valid) & ~self.is_faulty()
