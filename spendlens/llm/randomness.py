"""Statistical tests of whether a string could be a uniform random sample from its alphabet."""

import string
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.llm.expressions import array_sum, let

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase

# Name, regex and alphabet of each encoding, most specific first. Single-case strings with no digits
# are likely words rather than encoded data, so they fall through to base62 and fail the tests.
ENCODINGS = (
    ("decimal", "[0-9]+", _DIGITS),
    ("hex", "[0-9a-f]+", _DIGITS + "abcdef"),
    ("upper_hex", "[0-9A-F]+", _DIGITS + "ABCDEF"),
    ("base32", "(?=.*[0-9])[2-7A-Z]+", "234567" + _UPPER),
    ("upper_base36", "(?=.*[0-9])[0-9A-Z]+", _DIGITS + _UPPER),
    ("base36", "(?=.*[0-9][a-z])[0-9a-z]+", _DIGITS + _LOWER),
    ("base62", "[0-9A-Za-z]+", _DIGITS + _UPPER + _LOWER),
    ("base64", "[+/0-9A-Za-z]+", "+/" + _DIGITS + _UPPER + _LOWER),
    ("base64url", "[-_0-9A-Za-z]+", "-_" + _DIGITS + _UPPER + _LOWER),
)
_CHARACTER_CLASSES = ("[aeiou]", "[a-z&&[^aeiou]]", "[A-Z]", "[^a-zA-Z]")
TESTS = ("symbols", "classes", "runs", "serial")


def battery(token: Column) -> Column:
    """Return a struct of the token's `encoding`, each test's p-value and the combined `p_value`.

    | Test      | Fails if                                                              |
    | --------- | --------------------------------------------------------------------- |
    | `symbols` | some symbols of the alphabet are too frequent (chi-squared)           |
    | `classes` | vowels, consonants, capitals or others are too frequent (chi-squared) |
    | `runs`    | transitions between the alphabet's halves are too rare or too common  |
    | `serial`  | the alphabet indices of consecutive symbols are correlated            |

    Small p-values are evidence against randomness. The tests are not independent, so they are
    combined with a Bonferroni correction. The token must have at least two characters. Returns null
    if no encoding matches.
    """
    encoding_matches = [
        F.when(
            token.rlike(f"^{pattern}$"),
            F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet")),
        )
        for name, pattern, alphabet in ENCODINGS
    ]

    def run_tests(encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        base = F.length(alphabet)
        symbol_indices = F.transform(
            F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - 1
        )
        results = let(
            symbol_indices,
            lambda symbols: F.struct(
                encoding["name"].alias("encoding"),
                _symbol_uniformity_p_value(symbols, base).alias("symbols"),
                _class_uniformity_p_value(token, alphabet).alias("classes"),
                _runs_test_p_value(symbols, base).alias("runs"),
                _serial_correlation_p_value(symbols, base).alias("serial"),
            ),
        )
        return F.when(encoding.isNotNull(), let(results, _with_joint_p_value))

    return let(F.coalesce(*encoding_matches), run_tests)


def _with_joint_p_value(results: Column) -> Column:
    adjusted_p_values = (results[test] * len(TESTS) for test in TESTS)
    return results.withField("p_value", F.least(F.lit(1.0), *adjusted_p_values))


def _symbol_uniformity_p_value(symbols: Column, base: Column) -> Column:
    length = F.size(symbols)
    sum_squares = F.aggregate(
        F.array_distinct(symbols),
        F.lit(0.0),
        lambda acc, symbol: acc
        + F.pow(F.size(F.filter(symbols, lambda s: s == symbol)), 2),
    )
    return _chi_squared_tail(
        F.greatest(sum_squares * base / length - length, F.lit(0.0)), base - 1
    )


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value for the character class frequencies.

    The degrees of freedom count every class, which is conservative if some are absent.
    """

    def chi_squared_term(class_pattern: str) -> Column:
        probability = F.regexp_count(alphabet, F.lit(class_pattern)) / F.length(
            alphabet
        )
        expected = probability * F.length(token)
        residual = F.regexp_count(token, F.lit(class_pattern)) - expected
        return F.coalesce(F.try_divide(F.pow(residual, 2), expected), F.lit(0.0))

    statistic = reduce(add, map(chi_squared_term, _CHARACTER_CLASSES))
    return _chi_squared_tail(statistic, F.lit(len(_CHARACTER_CLASSES) - 1))


def _runs_test_p_value(symbols: Column, base: Column) -> Column:
    """Return the two-sided p-value of the runs test.

    Every alphabet has an even size, so each adjacent pair is a transition with probability 1/2.
    """
    n_pairs = F.size(symbols) - 1
    transitions = F.filter(
        symbols,
        lambda symbol, i: (2 * symbol < base) != (2 * F.get(symbols, i + 1) < base),
    )
    return 2 * _normal_upper_tail(
        F.abs(F.size(transitions) - n_pairs / 2) / F.sqrt(n_pairs / 4)
    )


def _serial_correlation_p_value(symbols: Column, base: Column) -> Column:
    def centre(symbol: Column) -> Column:
        return 2 * symbol - (base - 1)

    n_pairs = F.size(symbols) - 1
    products = F.transform(
        F.slice(symbols, 1, n_pairs),
        lambda symbol, i: centre(symbol) * centre(symbols[i + 1]),
    )
    variance = (base * base - 1) / 3
    return 2 * _normal_upper_tail(
        F.abs(array_sum(products)) / variance / F.sqrt(n_pairs)
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_upper_tail(
        (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)
    )


def _normal_upper_tail(z_score: Column) -> Column:
    """Approximate P(Z > `z_score`) for a standard normal Z (Börjesson and Sundberg)."""

    def upper_tail(z: Column) -> Column:
        density = F.exp(-z * z / 2) / F.sqrt(2 * F.pi())
        tail_prob = density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        return F.when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z_score, upper_tail)
