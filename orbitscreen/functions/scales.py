"""Thresholds and bins for classifying distance, altitude and solar flux."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Miss distance thresholds in km, below which a pair is rated critical, rated caution, or reported at all.
CRITICAL_KM = 10
CAUTION_KM = 30
SCREENING_RADIUS_KM = 50

# Upper altitude limit of low Earth orbit and thickness of each density shell, in km.
LOW_ORBIT_KM = 2000
SHELL_KM = 200


@dataclass(frozen=True)
class BinScale:
    """Contiguous bins with inclusive lower bounds. There is one more label than there are edges."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    @classmethod
    def of_ranges(
        cls, *edges: int, below: str | None = None, above: str | None = None
    ) -> BinScale:
        """Create bins labelled by range: ``<400``, ``400-600``, ..., ``>=35000``."""
        inner_labels = (f"{low}-{high}" for low, high in pairwise(edges))
        return cls(
            edges, (below or f"<{edges[0]}", *inner_labels, above or f">={edges[-1]}")
        )

    def label(self, col_name: str) -> Column:
        """Return the bin label for a column. Null and NaN fall into the last bin."""
        cases = " ".join(
            f"WHEN {col_name} < {edge!r}D THEN '{label}'"
            for edge, label in zip(self.edges, self.labels)
        )
        return expr(f"CASE {cases} ELSE '{self.labels[-1]}' END")


RISK_LEVELS = BinScale((CRITICAL_KM, CAUTION_KM), ("CRITICAL", "CAUTION", "SAFE"))
DISTANCE_BUCKETS = BinScale.of_ranges(*range(0, SCREENING_RADIUS_KM + 1, 10))
ALTITUDE_BANDS = BinScale.of_ranges(400, 600, 800, 1000, 1200, 2000, 35000)
INCLINATION_BANDS = BinScale.of_ranges(
    *range(0, 181, 10), below="unknown", above="unknown"
)

# Solar flare classes by X-ray flux in W/m^2.
FLARE_CLASSES = BinScale((1e-7, 1e-6, 1e-5, 1e-4), ("A", "B", "C", "M", "X"))
