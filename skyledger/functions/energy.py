"""Lenient and strict parsers for proton energy band labels such as ``>=10 MeV``."""

# Lower bounds, in MeV, of the eight integral proton bands that the weather service publishes.
PROTON_BANDS = (1, 5, 10, 30, 50, 60, 100, 500)


def energy_digits(label: str) -> str:
    """Extract the label's first digit sequence, so ``>=0.5 MeV`` yields 0; return null if there are no digits."""
    return f"try_cast(regexp_extract({label}, '[0-9]+', 0) AS DOUBLE)"


def energy_code(label: str) -> str:
    """Return the lower bound of the known band that exactly matches ``label``, or null if none does."""
    when_clauses = " ".join(
        f"WHEN '>={band} MeV' THEN {band}D" for band in PROTON_BANDS
    )
    return f"CASE {label} {when_clauses} END"
