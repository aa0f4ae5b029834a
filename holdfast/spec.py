"""Customer record specification: features, their roles and their allowed values."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql.types import NumericType, StructType

BINARY = "binary"
CATEGORICAL = "categorical"
NUMERIC = "numeric"


@dataclass(frozen=True)
class Feature:
    """A model input and its validation constraints.

    Attributes:
        field: The field name in JSON records.
        role: ``BINARY``, ``CATEGORICAL`` or ``NUMERIC``.
        choices: The allowed values of a string feature. If empty, any string is allowed.
        whole: Whether the value must be an integer.
        minimum: The minimum allowed value.
        maximum: The maximum allowed value.
        blank_is_zero: Whether a blank string is treated as 0, e.g. for a customer not yet billed.
        column: The column name in tables. Defaults to ``field`` in lower case.
    """

    field: str
    role: str
    choices: tuple[str, ...] = ()
    whole: bool = False
    minimum: float | None = None
    maximum: float | None = None
    blank_is_zero: bool = False
    column: str | None = None

    @property
    def name(self) -> str:
        """The feature's column name."""
        return self.column or self.field.lower()


@dataclass(frozen=True)
class FeatureSpec:
    """The features of a customer table, in column order, plus its key and label columns.

    Attributes:
        features: The model inputs.
        row_key: The column that uniquely identifies a row.
        customer: The customer ID column; it may contain duplicates or nulls.
        target: The raw label column.
        positive: The value of ``target`` that indicates churn.
    """

    features: tuple[Feature, ...]
    row_key: str = "line_no"
    customer: str = "customerid"
    target: str = "churn"
    positive: str = "Yes"

    def __iter__(self) -> Iterator[Feature]:
        return iter(self.features)

    def names(self, *roles: str) -> list[str]:
        """Return the feature column names, optionally filtered by ``roles``."""
        return [feature.name for feature in self if not roles or feature.role in roles]

    @property
    def text(self) -> list[str]:
        """Column names of the binary and categorical features."""
        return self.names(BINARY, CATEGORICAL)

    @property
    def numeric(self) -> list[str]:
        """Column names of the numeric features."""
        return self.names(NUMERIC)

    def role_of(self, column: str) -> str | None:
        """Return a column's role: a feature role, ``id``, ``label`` or None."""
        roles = {feature.name: feature.role for feature in self}
        return {**roles, self.customer: "id", self.target: "label"}.get(column)

    @classmethod
    def infer(
        cls, schema: StructType, binary: Sequence[str] = (), **overrides: str
    ) -> Self:
        """Infer a spec from a schema, treating non-numeric columns as categorical.

        ``binary`` lists the binary columns; ``overrides`` sets the spec's other attributes.
        """
        spec = cls((), **overrides)
        features = []
        for field in schema:
            if field.name not in (spec.row_key, spec.customer, spec.target):
                default_role = (
                    NUMERIC if isinstance(field.dataType, NumericType) else CATEGORICAL
                )
                role = BINARY if field.name in binary else default_role
                features.append(Feature(field.name, role, column=field.name))
        return replace(spec, features=tuple(features))


_YES_NO = ("Yes", "No")
_ADD_ON_CHOICES = ("Yes", "No", "No internet service")

# The fields of a telecom customer record and the values that the scoring service accepts.
TELECOM = FeatureSpec(
    (
        Feature("gender", BINARY, ("Female", "Male")),
        Feature("SeniorCitizen", NUMERIC, whole=True, minimum=0, maximum=1),
        Feature("Partner", BINARY, _YES_NO),
        Feature("Dependents", BINARY, _YES_NO),
        Feature("tenure", NUMERIC, whole=True, minimum=0),
        Feature("PhoneService", BINARY, _YES_NO),
        Feature("MultipleLines", CATEGORICAL, ("Yes", "No", "No phone service")),
        Feature("InternetService", CATEGORICAL, ("DSL", "Fiber optic", "No")),
        Feature("OnlineSecurity", CATEGORICAL, _ADD_ON_CHOICES),
        Feature("OnlineBackup", CATEGORICAL, _ADD_ON_CHOICES),
        Feature("DeviceProtection", CATEGORICAL, _ADD_ON_CHOICES),
        Feature("TechSupport", CATEGORICAL, _ADD_ON_CHOICES),
        Feature("StreamingTV", CATEGORICAL, _ADD_ON_CHOICES),
        Feature("StreamingMovies", CATEGORICAL, _ADD_ON_CHOICES),
        Feature("Contract", CATEGORICAL, ("Month-to-month", "One year", "Two year")),
        Feature("PaperlessBilling", BINARY, _YES_NO),
        Feature(
            "PaymentMethod",
            CATEGORICAL,
            (
                "Electronic check",
                "Mailed check",
                "Bank transfer (automatic)",
                "Credit card (automatic)",
            ),
        ),
        Feature("MonthlyCharges", NUMERIC, minimum=0, blank_is_zero=True),
        Feature("TotalCharges", NUMERIC, minimum=0, blank_is_zero=True),
    )
)
