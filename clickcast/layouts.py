"""Positional field layouts of the labelled CSV extracts."""

from __future__ import annotations

from dataclasses import dataclass, replace

from clickcast.errors import InvalidInputError

CLICK_FEATURES = (
    "list_slot",
    "price",
    "usual_price",
    "star_rating",
    "review_score",
    "is_chain",
    "location_score",
    "on_promotion",
    "stay_nights",
    "lead_days",
    "adults",
    "children",
    "visitor_stars",
    "distance_km",
    "affinity",
    "tax_included",
)
BOOKING_FEATURES = (*CLICK_FEATURES, "clicked")

_SEARCH_FIELDS = ("search_id", "searched_at", "destination_id", "property_id")


@dataclass(frozen=True)
class Layout:
    """The ordered fields of a CSV line. Models use only the features and the label.

    ``also_missing`` lists missing-value markers for features in addition to ``?``, such as ``NULL`` or an empty string.
    """

    name: str
    leading: tuple[str, ...]
    features: tuple[str, ...]
    label: str
    trailing: tuple[str, ...] = ()
    also_missing: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        return (*self.leading, *self.features, self.label, *self.trailing)

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.features)

    @property
    def first_feature_field(self) -> int:
        return len(self.leading)

    @property
    def label_field(self) -> int:
        return len(self.leading) + self.width

    def with_field_count(self, field_count: int) -> Layout:
        """Return a layout with ``field_count`` fields, replacing only the features with generic ones if resized."""
        if field_count == len(self.fields):
            return self
        num_features = field_count - (len(self.fields) - self.width)
        if num_features < 1:
            raise InvalidInputError(
                f"{field_count} fields leave no feature in the {self.name} layout"
            )
        return replace(
            self, features=tuple(f"feature_{index}" for index in range(num_features))
        )


CLICK = Layout("click", (*_SEARCH_FIELDS, "channel"), CLICK_FEATURES, "clicked")
# Revenue comes after the label and would cause target leakage, so it must never be used as a feature.
BOOKING = Layout("booking", _SEARCH_FIELDS, BOOKING_FEATURES, "booked", ("revenue",))
