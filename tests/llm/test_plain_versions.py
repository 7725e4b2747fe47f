"""Operators against plain Python versions of what they return. All rows are made up for the tests."""

import random
import re
from collections import Counter

import xxhash

from cirrus.llm import quality, simhash, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_verdict(url, rules):
    """The longest rule whose host the URL's host equals or ends in, and whose path the URL's path begins with."""
    after = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split(r"[/?#]", after)[0]
    path = re.split(r"[?#]", after[len(host) :])[0]
    host = host.lower()
    fits = []
    for rule, action in rules.items():
        name, rest = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + rest):
            fits.append((len(rule), len(name), rule, action))
    return max(fits)[2:] if fits else (None, "allow")


def test_url_verdicts_match_a_search_of_all_rules(spark):
    pick = random.Random(4)
    hosts = [".".join(pick.choices(["a", "bb", "com", "net", "xa"], k=n)) for n in (1, 2, 3, 4) for _ in range(30)]
    paths = ["/" + "".join(f"{x}/" for x in pick.choices(["en", "fr", "e"], k=n)) for n in (0, 1, 2) for _ in range(5)]
    rules = {pick.choice(hosts) + pick.choice(paths): pick.choice(["allow", "block"]) for _ in range(400)}
    urls = [f"http://{pick.choice(hosts).upper()}{pick.choice(paths)}{pick.choice(['', '?q=/en/', '#x', 'e'])}" for _ in range(500)]
    urls += [None, "", "no mark", "http://", "://com", "http://com?x"]
    table = spark.createDataFrame(list(rules.items()), "rule string, action string").repartition(5)
    files = url_rules.RuleFiles.write(table)
    found = url_rules.judge(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, url string"), files)
    assert {r.i: (r._url.rule, r._url.verdict) for r in found.collect()} == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}


def test_no_rules_allow_everything(spark):
    files = url_rules.RuleFiles.write(spark.createDataFrame([], "rule string, action string"))
    pages = spark.createDataFrame([("http://a.com/x",), (None,)], "url string")
    assert [(r._url.rule, r._url.verdict) for r in url_rules.judge(pages, files).collect()] == [(None, "allow")] * 2
    assert url_rules.judge(pages.limit(0), files).count() == 0


def odd_texts():
    pick = random.Random(8)
    parts = ["a", "b", "é", "B!", "#x", "$$", "\U0001f600", " ", "Z"]
    gaps = [" ", " ", " ", "\n", "\n", "\t", "  ", "\r\n", "\x0b"]
    texts = ["".join(pick.choice(parts) + pick.choice(gaps) for _ in range(pick.choice([3, 12, 60, 400]))) for _ in range(150)]
    return [*texts, None, "", " \n ", "a", "\n\n", "a b c d e " * 3, "x\nx\n\nx"]


def test_text_measures_match_plain_counts():
    for text in odd_texts():
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert quality.measure(text.encode() if text is not None else None)[:5] == expected


def test_fingerprints_match_counts_of_each_bit():
    for text in odd_texts():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode() if text is not None else None, 3) % 2**64 == expected
