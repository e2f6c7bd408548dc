"""Site-specific lists of codes and names."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass


@dataclass(frozen=True)
class SiteCodes:
    """Site-specific code lists, stored on the `Run` so all marts in a refresh use the same values.

    - `benefits`: codes of the tracked entitlements.
    - `fast_models`: AI models subject to the shorter time limit.
    - `screenings`: procedures paid at a lower rate when the AI classifies them as normal.
    - `oncology_centres`: oncology units that cannot be identified as such by name.
    """

    benefits: tuple[str, ...] = ("940", "941")
    fast_models: tuple[int, ...] = (
        1099,
        1150,
        1181,
        1182,
        1185,
        1186,
        1187,
        1190,
        1253,
    )
    screenings: tuple[str, ...] = ("33", "34", "427")
    oncology_centres: tuple[str, ...] = ("Zurmal Blood Centre", "Fenlup Tumour Centre")

    @classmethod
    def from_json(cls, text: str) -> SiteCodes:
        """Override defaults from a JSON object. Unknown keys or wrong types raise `ValueError`."""
        overrides = json.loads(text)
        defaults = asdict(cls())
        if not isinstance(overrides, dict) or not overrides.keys() <= defaults.keys():
            raise ValueError(
                f"expected an object with any of the lists {', '.join(defaults)}"
            )
        for name, values in overrides.items():
            expected_type = type(defaults[name][0])
            if not isinstance(values, list) or any(
                type(value) is not expected_type for value in values
            ):
                raise ValueError(f"{name} must be a list of {expected_type.__name__}")
        return cls(**{name: tuple(values) for name, values in overrides.items()})
