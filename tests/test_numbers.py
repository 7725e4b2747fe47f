import math

import pytest

from cirrus.functions.numbers import double_text, java_double_text


@pytest.mark.parametrize(
    "value,text",
    [
        (200.0, "200.0"),
        (-5.0, "-5.0"),
        (120.0, "120.0"),
        (-5.5, "-5.5"),
        (102.33333333333333, "102.33333333333333"),
        (5e-4, "5.0E-4"),
        (1.25e7, "1.25E7"),
        (1e-3, "0.001"),
        (9999999.0, "9999999.0"),
        (1e7, "1.0E7"),
        (1e23, "1.0E23"),
        (2.82879384806159e17, "2.82879384806159E17"),
        (0.0047562746, "0.0047562746"),
        (2.2034742559349097e-4, "2.2034742559349097E-4"),
        (0.0, "0.0"),
    ],
)
def test_shortest_java_layout(value, text):
    assert java_double_text(value) == text


def test_round_trip_of_random_doubles():
    import random

    rng = random.Random(7)
    for _ in range(2000):
        x = rng.uniform(-1, 1) * 10 ** rng.randint(-12, 12)
        assert float(java_double_text(x)) == x


def test_column_version(spark):
    df = spark.createDataFrame([(1.0,), (None,), (5e-4,)], "x double")
    got = [r[0] for r in df.select(double_text(df.x)).collect()]
    assert got == ["1.0", None, "5.0E-4"]
    assert not math.isnan(1.0)


def test_shortest_text_properties():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=3000, deadline=None)
    @given(st.floats(allow_nan=False, allow_infinity=False))
    def check(x):
        text = java_double_text(x)
        assert float(text) == x
        mantissa = text.split("E")[0]
        assert "." in mantissa and not mantissa.endswith(".")
        plain = 1e-3 <= abs(x) < 1e7 or x == 0.0
        assert ("E" not in text) == plain
        digits = mantissa.replace("-", "").replace(".", "").strip("0")
        assert len(digits) <= len(repr(abs(x)).split("e")[0].replace(".", "").strip("0")) or digits == ""

    check()
