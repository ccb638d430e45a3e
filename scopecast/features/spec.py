"""Baseline feature definitions, naming conventions and expansion into columns."""

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from scopecast.functions.sql_text import literal
from scopecast.operators.encoding import (
    Category,
    Vocabulary,
    get_feature_names,
    build_vocabulary,
)
from scopecast.schema import ADJUSTMENT, MEASURES, SCORES

HAS_SECTORS = "has_sectors"
SUMS = "child_sums"

# With more map lookups than this, whole-stage codegen produces a method too large for the JVM to compile.
# A higher-order function in the projection makes Spark generate many small methods instead, which is twice as fast.
_MAX_INLINE_LOOKUPS = 12


class FeatureFamily(NamedTuple):
    """A group of features derived from one categorical column, named ``<prefix><code><suffix>``."""

    source: str
    prefix: str
    suffix: str = ""

    @property
    def name_sql(self) -> str:
        """SQL expression for a row's feature name; evaluates to null if the code is null."""
        return (
            f"concat('{self.prefix}', CAST({self.source} AS STRING), '{self.suffix}')"
        )

    def vocabulary(self, names: Iterable[str], code_type: type = str) -> Vocabulary:
        """Build a vocabulary from the feature names that match this family's prefix."""
        matching_names = [name for name in names if name.startswith(self.prefix)]
        codes = [
            code_type(name.removeprefix(self.prefix).removesuffix(self.suffix))
            for name in matching_names
        ]
        return build_vocabulary(codes, self.prefix, self.suffix)


# Naming conventions for features derived from categorical codes.
REGION_FAMILY = FeatureFamily("region_code", "region_code_")
SECTOR_FAMILY = FeatureFamily("nace_level_1_code", "sect_", "_pct")
FINE_SECTOR_FAMILY = FeatureFamily("nace_level_2_code", "sect_", "_pct")
GOAL_FAMILY = FeatureFamily("sdg_id", "sdg_id_")


@dataclass(frozen=True)
class FeatureSpec:
    """Fitted vocabularies and selected features, used to reproduce the same columns for any company."""

    regions: Vocabulary
    sectors: Vocabulary
    goals: Vocabulary
    selected: tuple[str, ...] = ()

    @property
    def candidates(self) -> dict[str, str]:
        """Mapping from column name to feature name for all candidates, in feature order."""
        return (
            {name: name for name in MEASURES}
            | get_feature_names(self.regions)
            | get_feature_names(self.sectors)
            | {ADJUSTMENT: ADJUSTMENT}
            | get_feature_names(self.goals)
        )

    @property
    def names(self) -> dict[str, str]:
        """Mapping from column name to feature name for the selected features."""
        candidates = self.candidates
        return {column: candidates[column] for column in self.selected}

    @property
    def families(self) -> dict[str, list[str]]:
        """Candidate feature columns, grouped by family."""
        return {
            "revenue": ["revenue"],
            "scores": list(SCORES),
            "region": list(get_feature_names(self.regions)),
            "sectors": list(get_feature_names(self.sectors)),
            "activities": [ADJUSTMENT],
            "goals": list(get_feature_names(self.goals)),
        }

    def expand(self, df: DataFrame) -> DataFrame:
        """Expand the selected features into columns. ``df`` must hold companies joined to their ``child_sums``."""
        region_exprs = {
            region.column: f"region_code <=> {literal(region.value)}"
            for region in self.regions
        }
        map_keys = {
            column: name
            for column, name in self.names.items()
            if column not in (*MEASURES, *region_exprs)
        }
        map_expr = (
            SUMS
            if len(map_keys) <= _MAX_INLINE_LOOKUPS
            else f"map_filter({SUMS}, (name, value) -> value != 0)"
        )
        sum_exprs = {
            column: f"coalesce({map_expr}[{literal(name)}], 0D)"
            for column, name in map_keys.items()
        }
        count_exprs = {
            goal.column: f"CAST({sum_exprs[goal.column]} AS BIGINT)"
            for goal in self.goals
            if goal.column in sum_exprs
        }
        feature_exprs = region_exprs | sum_exprs | count_exprs
        return df.selectExpr(
            f"* EXCEPT ({SUMS}, {HAS_SECTORS})",
            f"coalesce({HAS_SECTORS}, false) AS {HAS_SECTORS}",
            *[
                f"{feature_exprs[column]} AS {column}"
                for column in self.selected
                if column in feature_exprs
            ],
        )

    def to_json(self) -> dict:
        """Return the spec as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> "FeatureSpec":
        """Deserialize a spec from the output of ``to_json``."""
        vocabularies = [
            tuple(Category(*entry) for entry in data[key])
            for key in ("regions", "sectors", "goals")
        ]
        return cls(*vocabularies, tuple(data["selected"]))
