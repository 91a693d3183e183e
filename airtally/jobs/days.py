"""Date ranges for jobs that read or overwrite whole days."""

from dataclasses import dataclass

from pyspark.sql import Column


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``, both in yyyyMMdd format."""

    first: str
    last: str

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the first day, {self.first}, is after the last, {self.last}"
            )

    def include(self, day: Column) -> Column:
        """Check whether a yyyyMMdd day falls within the range."""
        return day.between(self.first, self.last)


ALL_DAYS = DayRange("00000000", "99999999")
