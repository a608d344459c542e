"""Factors of the survey and the row flags that measure them.

A factor is a set of eligible rows and two arms. A row favours the factor's
default side when it is eligible and matches either arm: "the default panel was
saved" (``Saved`` 1 and the first value) or its mirror "the other panel was not
saved" (``Saved`` 0 and the second value). The default counting is ``paired``.
Two further modes count only the first arm, a cheaper but biased estimate:

``first_arm``
    eligible rows matching the first arm only (about half of ``paired``);
``first_arm_unscoped``
    rows matching the first arm, eligible or not, over the eligible count, so a
    share may exceed 1.

For intervention both first-arm modes count rows whose ``Saved`` equals
``Intervention``, which is the paired rule for that factor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from choicelab.functions.codes import code_is

MODES = ("paired", "first_arm", "first_arm_unscoped")


@dataclass(frozen=True)
class Factor:
    """One measured factor: its output suffix, eligibility and two arms."""

    name: str
    kind: str  # "attribute", "intervention" or "legality"
    scenario_type: str | None = None
    default_level: str | None = None
    other_level: str | None = None

    def eligible(self) -> Column:
        if self.kind == "intervention":
            return F.lit(True)
        if self.kind == "legality":
            return code_is("PedPed", 1) & (code_is("CrossingSignal", 1) | code_is("CrossingSignal", 2))
        return F.col("ScenarioType") == F.lit(self.scenario_type)

    def first_value(self) -> Column:
        if self.kind == "intervention":
            return code_is("Intervention", 1)
        if self.kind == "legality":
            return code_is("CrossingSignal", 1)
        return F.col("AttributeLevel") == F.lit(self.default_level)

    def second_value(self) -> Column:
        if self.kind == "intervention":
            return code_is("Intervention", 0)
        if self.kind == "legality":
            return code_is("CrossingSignal", 2)
        return F.col("AttributeLevel") == F.lit(self.other_level)

    def paired_match(self) -> Column:
        """Either arm, ignoring eligibility."""
        return (code_is("Saved", 1) & self.first_value()) | (code_is("Saved", 0) & self.second_value())

    def numerator(self, mode: str = "paired") -> Column:
        """Rows counted in the share's numerator under ``mode``; never NULL."""
        if mode not in MODES:
            raise ValueError(f"unknown counting mode {mode!r}; expected one of {MODES}")
        if mode == "paired" or self.kind == "intervention":
            expr = self.eligible() & self.paired_match()
        elif mode == "first_arm":
            expr = self.eligible() & code_is("Saved", 1) & self.first_value()
        else:
            expr = code_is("Saved", 1) & self.first_value()
        return F.coalesce(expr, F.lit(False))

    def eligible_flag(self) -> Column:
        """Eligibility as a boolean that is never NULL; missing codes give false."""
        return F.coalesce(self.eligible(), F.lit(False))


def attribute_factor(name: str, scenario_type: str, default_level: str, other_level: str) -> Factor:
    """A caller-defined factor on one ``ScenarioType`` and two ``AttributeLevel`` values."""
    return Factor(name, "attribute", scenario_type, default_level, other_level)


# The six measured factors: output suffix, scenario type and the level names of the
# default and the other side, as the survey defines them.
INTERVENTION = Factor("intervention", "intervention")
LEGALITY = Factor("legality", "legality")
UTILITARIAN = attribute_factor("util", "Utilitarian", "More", "Less")
GENDER = attribute_factor("gender", "Gender", "Male", "Female")
SOCIAL_STATUS = attribute_factor("social", "Social Status", "High", "Low")
AGE = attribute_factor("age", "Age", "Young", "Old")

SIX_FACTORS = (INTERVENTION, LEGALITY, UTILITARIAN, GENDER, SOCIAL_STATUS, AGE)

# Factors the survey declares whose levels are only known from its documentation.
SPECIES = attribute_factor("species", "Species", "Hoomans", "Pets")
FITNESS = attribute_factor("fitness", "Fitness", "Fit", "Unfit")

FACTORS_BY_NAME = {f.name: f for f in SIX_FACTORS}


def factor_named(name: str) -> Factor:
    """Resolve a factor by its output suffix; an unknown name is an error."""
    try:
        return FACTORS_BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown factor {name!r}; expected one of {sorted(FACTORS_BY_NAME)}") from None
