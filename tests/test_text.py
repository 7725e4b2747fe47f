from cirrus.operators import text as T
from tests.conftest import rows


def test_tokenize_examples(spark):
    lines = ["the cat The cat.", " a  b  ", "", "  ", "a\tb the", "x y café café"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no bigint, line string")
    tokens = {}
    for r in T.tokenize(df).orderBy("line_no", "pos").collect():
        tokens.setdefault(r.line_no, []).append(r.word)
    assert tokens.get(0) == ["the", "cat", "The", "cat."]
    assert tokens.get(1) == ["", "a", "", "b"]
    assert tokens.get(2) == [""]
    assert 3 not in tokens
    assert tokens.get(4) == ["a\tb", "the"]
    assert tokens.get(5) == ["x y", "café", "café"]
    counts = dict((r.word, r.n) for r in T.word_count(T.tokenize(df.filter("line_no < 5"))).collect())
    assert counts[""] == 3 and counts["the"] == 2 and len(counts) == 8


def java_split_on_space(line):
    """Split on U+0020 keeping leading and inner empty pieces, dropping trailing ones."""
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_tokenize_random_lines_match_split_rules(spark):
    import random

    rng = random.Random(11)
    alphabet = ["a", "b", " ", " ", "\t", " ", "é", "é", ".", "T"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no bigint, line string")
    got = {}
    for r in T.tokenize(df).collect():
        got.setdefault(r.line_no, {})[r.pos] = r.word
    for i, line in enumerate(lines):
        expected = java_split_on_space(line)
        tokens = [got.get(i, {})[p] for p in sorted(got.get(i, {}))]
        assert tokens == expected, repr(line)
