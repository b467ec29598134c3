"""Table specification: id, label, typed columns, ranges, domains, encodings.

Operators take these pieces as arguments; ``APPLICANTS`` is the preset for
the insurance-charge data this library was built around.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    id_col: str
    label: str
    # raw columns in order, with Spark SQL type names
    columns: tuple[tuple[str, str], ...]
    # inclusive numeric bounds
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)
    # closed category sets (exact, case-sensitive match for batches)
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    # binary encodings: column -> (value coded 1, value coded 0)
    binary: dict[str, tuple[str, str]] = field(default_factory=dict)
    # one-hot encodings: column -> sorted levels; the first level is dropped
    one_hot: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def raw_features(self) -> list[str]:
        return [c for c in self.column_names if c != self.label]

    @property
    def features(self) -> list[str]:
        """Encoded feature columns in model order."""
        out: list[str] = []
        for c in self.raw_features:
            if c in self.one_hot:
                out.extend(f"{c}_{lvl}" for lvl in self.one_hot[c][1:])
            else:
                out.append(c)
        return out

    @property
    def encoded_columns(self) -> list[str]:
        """Encoded table layout: features in raw order, indicators last, label before them."""
        base = [c for c in self.column_names if c not in self.one_hot]
        ind = [f"{c}_{lvl}" for c in self.one_hot for lvl in self.one_hot[c][1:]]
        return base + ind

    def type_of(self, col: str) -> str:
        return dict(self.columns)[col]


# The insurance-charge preset: six applicant attributes and the annual charge.
APPLICANTS = TableSpec(
    id_col="record_id",
    label="charges",
    columns=(
        ("age", "int"),
        ("sex", "string"),
        ("bmi", "double"),
        ("children", "int"),
        ("smoker", "string"),
        ("region", "string"),
        ("charges", "double"),
    ),
    # allowed ranges, inclusive
    ranges={"age": (18, 100), "bmi": (10, 60), "children": (0, 10), "charges": (0, 200000)},
    # allowed category values
    domains={
        "sex": ("male", "female"),
        "smoker": ("yes", "no"),
        "region": ("northeast", "northwest", "southeast", "southwest"),
    },
    # value coded 1, value coded 0
    binary={"sex": ("female", "male"), "smoker": ("yes", "no")},
    # levels fixed once on the training batch; northeast is the dropped base level
    one_hot={"region": ("northeast", "northwest", "southeast", "southwest")},
)

# Fences of the IQR cap: k times the inter-quartile range beyond the quartiles.
IQR_K = 1.5
CAPPED = ("bmi", "charges")
