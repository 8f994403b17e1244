"""SQL expression strings for the standard normal distribution, since Spark has no `erf`."""

from numpy.polynomial.hermite_e import herme2poly

# Abramowitz and Stegun (1964), formula 26.2.17: scale and coefficients, lowest power first.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def pdf(z: str) -> str:
    return f"(exp(-pow({z}, 2) / 2) / sqrt(2 * pi()))"


def survival_function(z: str) -> str:
    """Return SQL for P(Z > z), accurate to 1e-7, where `z` is an expression of type double."""
    polynomial = " + ".join(
        f"{coefficient} / pow(1 + {_TAIL_SCALE} * abs({z}), {power})"
        for power, coefficient in enumerate(_TAIL_COEFFICIENTS, start=1)
    )
    return f"(0.5 + sign({z}) * ({pdf(z)} * ({polynomial}) - 0.5))"


def hermite(degree: int, z: str) -> str:
    """Return SQL for the probabilists' Hermite polynomial of the given degree.

    Multiplying it by the PDF gives the PDF's derivative of that order, up to sign.
    """
    coefficients = herme2poly([0] * degree + [1])
    terms = (
        f"{coeff} * pow({z}, {power})"
        for power, coeff in enumerate(coefficients)
        if coeff
    )
    return f"({' + '.join(terms)})"
