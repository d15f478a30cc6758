"""Statistical tests for whether a string is uniformly random in its inferred encoding."""

import math
import re
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelake.llm.expressions import let

# Alphabets commonly used to encode secret keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[^a-zA-Z]")


def infer_encoding(value: Column) -> Column:
    """Return the name of the encoding with the smallest alphabet that covers ``value``.

    The result is null if none matches, or if ``value`` uses a single character class, as a plain
    word or number does.
    """
    is_single_class = value.rlike(
        f"^(?:{'|'.join(f'{char_class}*' for char_class in _CHARACTER_CLASSES)})$"
    )
    matches = [
        F.when(value.rlike(f"^[{re.escape(alphabet)}]+$"), name)
        for name, alphabet in ENCODINGS.items()
    ]
    return F.when(~is_single_class, F.coalesce(*matches))


def run_randomness_tests(value: Column, encoding: Column) -> Column:
    """Return the p-values of four randomness tests on a string of two or more characters.

    Small p-values indicate structure. ``symbols`` and ``classes`` are chi-squared tests of
    uniformity over the alphabet, by symbol and by character class; the latter also has power on
    short strings. ``runs`` counts transitions between the lower and upper halves of the alphabet,
    and ``serial`` tests the correlation between adjacent symbols.
    """

    def run_tests(alphabet: Column) -> Column:
        midpoint = (F.length(alphabet) + 1) / 2
        centred = F.transform(
            F.split(value, ""), lambda symbol: F.instr(alphabet, symbol) - midpoint
        )
        return let(
            let(centred, _adjacent_products),
            lambda products: F.struct(
                _symbol_uniformity_p_value(value, alphabet).alias("symbols"),
                _class_uniformity_p_value(value, alphabet).alias("classes"),
                _runs_test_p_value(products).alias("runs"),
                _serial_correlation_p_value(products, F.length(alphabet)).alias(
                    "serial"
                ),
            ),
        )

    alphabets = F.map_from_arrays(
        F.lit(list(ENCODINGS)), F.lit(list(ENCODINGS.values()))
    )
    return let(alphabets[encoding], run_tests)


def combined_p_value(p_values: Column) -> Column:
    """Combine the four p-values with Fisher's method; they are nearly independent on random input."""

    def tail_probability(statistic: Column) -> Column:
        return F.exp(-statistic) * sum(
            statistic**k / math.factorial(k) for k in range(4)
        )

    def negative_log_product(p: Column) -> Column:
        product = p.symbols * p.classes * p.runs * p.serial
        return -F.log(F.greatest(product, F.lit(1e-300)))

    return let(let(p_values, negative_log_product), tail_probability)


def _symbol_uniformity_p_value(value: Column, alphabet: Column) -> Column:
    n, k = F.octet_length(value), F.length(alphabet)
    counts = F.transform(
        F.split(alphabet, ""), lambda s: n - F.octet_length(F.replace(value, s))
    )
    return _chi_squared_tail(
        _array_sum(counts, lambda count: count**2) * k / n - n, k - 1
    )


def _class_uniformity_p_value(value: Column, alphabet: Column) -> Column:
    def chi_squared_term(char_class: Column) -> Column:
        expected = (
            F.regexp_count(alphabet, char_class)
            / F.length(alphabet)
            * F.octet_length(value)
        )
        return F.try_divide(
            (F.regexp_count(value, char_class) - expected) ** 2, expected
        )

    class_terms = F.array_compact(
        F.array(
            [chi_squared_term(F.lit(char_class)) for char_class in _CHARACTER_CLASSES]
        )
    )
    return let(
        class_terms,
        lambda terms: _chi_squared_tail(_array_sum(terms), F.size(terms) - 1),
    )


def _adjacent_products(centred: Column) -> Column:
    next_values = F.slice(centred, 2, F.size(centred))
    return F.transform(next_values, lambda next_value, i: next_value * centred[i])


def _runs_test_p_value(products: Column) -> Column:
    sign_changes = F.size(F.filter(products, lambda product: product < 0))
    n = F.size(products)
    return 2 * _normal_tail(
        F.greatest(F.abs(sign_changes - n / 2) - 0.5, F.lit(0)) / F.sqrt(n / 4)
    )


def _serial_correlation_p_value(products: Column, alphabet_size: Column) -> Column:
    variance = (alphabet_size**2 - 1) / 12
    return 2 * _normal_tail(
        F.abs(_array_sum(products)) / variance / F.sqrt(F.size(products))
    )


def _array_sum(values: Column, transform=lambda x: x) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + transform(x))


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) for a standard normal variable Z (Abramowitz and Stegun, 26.2.17)."""
    coefficients = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)

    def tail_probability(x: Column) -> Column:
        t = 1 / (1 + 0.2316419 * F.abs(x))
        polynomial = reduce(
            lambda acc, coeff: (acc + coeff) * t, reversed(coefficients), 0
        )
        upper_tail = F.exp(-x * x / 2) / math.sqrt(2 * math.pi) * polynomial
        return F.when(x < 0, 1 - upper_tail).otherwise(upper_tail)

    return let(z, tail_probability)
