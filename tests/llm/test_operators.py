"""Operators against brute force or an exact round trip, on small rows that hold the odd cases:
null, empty and repeated texts, ties, and columns whose names the operators use themselves.
All texts are made up for the tests."""

import hashlib
import re
from collections import Counter

import pytest

from cirrus.llm import bpe, chat, decontaminate, language, licenses, pii, quality, queries, repeats, simhash, url_rules
from cirrus.llm.components import connected_components

PROSE = " ".join(f"word{i * 7 % 90}" for i in range(80))
TEXTS = [
    PROSE,
    PROSE,
    PROSE.replace("word7 ", "other ", 1),
    "Write to jo.doe@mail.example.com or +1 (706) 555-3138, card 4111 1111 1111 1111, host 10.0.0.256 or 10.0.0.25.",
    "one\ttwo été \U0001f600 three four's  ",
    "",
    None,
    "a",
    "Same same. " * 30,
    "BUY!! NOW!! " * 4 + " ".join(f"$$${i}" for i in range(20)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 0, "clash") for i, t in enumerate(TEXTS)] + [(None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int, fp string").repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_keeps_columns_and_drops_junk(spark, docs):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 3}
    assert quality.keep_good(docs.limit(0)).count() == 0
    clash = quality.keep_good(docs.selectExpr("text", "doc_id as _measures", "1 as _quality", "2 as row", "3 as _vote_few_symbols"))
    assert {tuple(r)[1:] for r in clash.collect()} == {(i, 1, 2, 3) for i in range(4)}


def test_near_duplicates_match_all_pairs(spark, docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint(t.encode() if t else None, 3) for i, t in enumerate(TEXTS)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if bin((prints[a] ^ prints[b]) % 2**64).count("1") <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: found[i].component_id for i in prints} == group
    assert simhash.keep_first(docs).filter("doc_id is not null").count() == len(set(group.values()))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    other, third = PROSE.replace("word", "tree"), PROSE.replace("word", "stone")
    rows = [(1, PROSE), (1, PROSE), (2, PROSE), (None, PROSE), (2, other), (None, third), (None, third)]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=repr) == [(1, PROSE), (2, other), (None, third)]


@pytest.mark.parametrize("max_bits", [1, 2, 3, 5])
def test_links_find_every_close_pair(spark, max_bits):
    values = [0, 1, 3, 7, -1, -(2**63), 2**62, 2**62 + 2**31, 2**40 + 5, 2**40 + 4, 12345678901234567, 12345678901234567 ^ (1 << 50)]
    near = {(a, b) for a in values for b in values if a != b and bin((a ^ b) % 2**64).count("1") <= max_bits}
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "fp long"), max_bits).collect()
    assert {p for r in found for p in ((r.a, r.b), (r.b, r.a))} == near


def test_links_do_not_pass_through_the_driver(spark):
    prints = spark.range(3).withColumnRenamed("id", "fp")
    assert "Broadcast" not in simhash.links(prints, 2)._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_chain(spark):
    chain = [(i + 1, i) for i in range(40)] + [(100, 101), (100, 101), (5, 5)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeats_match_brute_force(docs):
    width, seen = 35, Counter()
    for t in TEXTS:
        w = words(t)
        seen.update(tuple(w[i : i + width]) for i in range(len(w) - width + 1))
    for r in repeats.remove_repeats(docs, width).filter("doc_id is not null").collect():
        w = words(TEXTS[r.doc_id])
        gone = {i + j for i in range(len(w) - width + 1) if seen[tuple(w[i : i + width])] > 1 for j in range(width)}
        assert r.kept == " ".join(x for i, x in enumerate(w) if i not in gone)
        assert sum(b - a for a, b in r.removed) == len(gone)


def test_leaks_give_offsets_into_the_text(spark, docs):
    passage = " ".join(PROSE.upper().split()[20:32])
    items = [(1, passage + "!"), (2, "no such words here"), (3, None), (4, "EXAMPLE com")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r._leaks for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found[0]["items"] == ["1"] and found[0].n_hit == 12
    start, end = found[0].spans[0]
    assert TEXTS[0][start:end] == passage.lower()
    assert found[3]["items"] == ["4"] and found[5].n_hit == found[6].n_hit == 0
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).filter("_leaks.n_hit > 0").count() == 0


def test_large_benchmarks_are_scanned_in_parts(spark, docs):
    """The parts find what one automaton finds, also where an item is larger than a part or hits of two parts meet."""
    prose = PROSE.split()
    items = [(1, " ".join(prose[5:18])), (2, " ".join(prose[18:30])), (3, " ".join(prose[40:75])), (4, "EXAMPLE com"), (None, "one two"), (5, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    whole, cut = (sorted(decontaminate.find_leaks(docs, benchmark, part_bytes=n).collect(), key=repr) for n in (decontaminate.PART_BYTES, 160))
    assert whole == cut and sum(r._leaks.n_hit > 0 for r in cut) == 5
    large = benchmark.union(spark.range(3).selectExpr("id + 10", "repeat('some other words ', 50000)"))
    kept = decontaminate.drop_leaks(docs, large)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {5, 6, 7, 8, 9, None}


def test_private_spans_and_mask(docs):
    found = pii.find_private(docs, pii.fit_classifier(docs))
    by_id = {r.doc_id: r._private for r in found.collect()}
    assert [s.kind for s in by_id[3]] == ["email", "phone", "card", "ip"]
    assert by_id[6] == [] and by_id[None] == []
    masked = {r.doc_id: r.text for r in pii.mask_private(docs).collect()}
    assert masked[3] == "Write to <email> or <phone>, card <card>, host 10.0.0.256 or <ip>."
    assert masked[4] == TEXTS[4] and masked[6] is None


def test_values_after_telling_words_are_masked(spark):
    """All values are made up for the test."""
    private = {
        "my password: hunter2, ok": "my password: <value>, ok",
        "passport C01X00T47 lost": "passport <value> lost",
        "passport number C01X00T48.": "passport number <value>.",
        "un téléphone 06 12 34 56 78 ici": "un téléphone <value> ici",
        "call 555.123.4567 now": "call <value> now",
        "IBAN DE89 3704 0044 0532 0130 00 and": "IBAN <value> and",
        "api_key='x9!kQ2'": "api_key='<value>'",
    }
    harmless = ["see page 12 for", "License, version 3.", "the key idea of it", "call me later", "figure 7 shows", "a token gesture"]
    texts = spark.createDataFrame([(t,) for t in [*private, *harmless]], "text string").coalesce(1)
    assert [r.text for r in pii.mask_private(texts).collect()] == [*private.values(), *harmless]


def test_token_ids_round_trip(docs):
    ranks = bpe.default_ranks()
    encoded = bpe.encode(docs, ranks)
    decoded = {r.doc_id: bytes(r.raw) for r in encoded.select("doc_id", bpe.decode(encoded.token_ids, ranks).alias("raw")).collect()}
    assert decoded == {i: (t or "").encode() for i, t in enumerate(TEXTS)} | {None: b""}
    assert bpe.encode(docs.limit(0), ranks).count() == 0


def test_language_on_held_out_text(spark):
    samples = {"en": "the cat and the dog were with this house", "fr": "le chat et les chiens dans une maison avec", "de": "der hund und die katze sind nicht in dem haus"}
    texts = [(" ".join(t.split()[i % 5 :] * (1 + i % 3)), k) for k, t in samples.items() for i in range(40)]
    model = language.train([t for t, _ in texts], [k for _, k in texts])
    odd = spark.createDataFrame([("the dogs and this cat",), ("les chats et une maison",), ("12 34",), (None,)], "text string")
    found = [r.f for r in odd.coalesce(1).select(language.identify(odd.text, model).alias("f")).collect()]
    assert [f.lang for f in found] == ["en", "fr", "und", "und"]


def test_url_rules(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("both.com/", "allow"), ("both.com/", "block"), (None, "block")]
    urls = ["http://WWW.Example.com/en/1?q", "http://example.com/fr", "http://xexample.com/en/", "ftp://both.com/a", "x.com/", None, "http://com"]
    urls.append("http://" + "a." * 50_000 + "example.com/en/")
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string").coalesce(1)
    files = url_rules.RuleFiles.write(spark.createDataFrame(rules, "rule string, action string"))
    found = [r._url for r in url_rules.judge(pages, files).collect()]
    assert [f.rule for f in found] == ["example.com/en/", "com/", "com/", "both.com/", None, None, None, "example.com/en/"]
    assert [f.verdict for f in found] == ["block", "allow", "allow", "block", "allow", "allow", "allow", "block"]


def test_licenses_are_known_in_any_dress(spark):
    texts = ["Copyright (c) 2020 A. Body\n" + licenses.MIT.upper().replace("\n", "  "), "released under the mit licence", "MIT", None]
    found = licenses.recognise(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string"), licenses.known_licenses(spark))
    assert [r._license for r in found.orderBy("id").collect()] == ["MIT", "MIT", None, None]


def test_full_licence_texts_are_known(spark):
    longest = {name: max((t for n, t in licenses.KNOWN if n == name), key=len) for name, _ in licenses.KNOWN}
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"]
    assert all(len(longest[n]) > 1000 for n in names)
    texts = [(n, t) for n in names for t in (longest[n].replace("\n", "\r\n  "), " ".join(longest[n].split()))]
    found = licenses.recognise(spark.createDataFrame(texts, "name string, text string"), licenses.known_licenses(spark))
    assert [r for r in found.collect() if r._license != r.name] == []


def test_licences_inside_documents_are_found(spark, scratch):
    header = next(t for n, t in licenses.KNOWN if n == "Apache-2.0" and t.startswith("Licensed") and "\n" in t)
    texts = [
        "# A tool\n\nIt does things.\n\n## License\n\nCopyright (c) 2020 A. Body\n\n" + licenses.MIT.replace("conditions:\n", "conditions:\n\n"),
        "/*\n * Copyright 2020 Foo\n *\n * " + header.replace("\n", "\n * ").replace("2.0\n * Unless", "2.0\n *\n * Unless") + "\n */\nint main() {}",
        "first\nReleased under the MIT License.\nlast",
        "no licence\n\nhere",
        None,
    ]
    spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").write.parquet(f"{scratch}/documents.parquet")
    found = queries.document_licenses(spark, scratch).orderBy("doc_id").collect()
    assert [(r.license, r.notices) for r in found] == [(None, ["MIT"]), (None, ["Apache-2.0"]), (None, ["MIT"]), (None, []), (None, [])]


def test_only_the_copyright_statement_is_left_out(spark):
    flat = licenses.MIT.replace("\n", " ")
    texts = ["Copyright (c) 2021 Foo. Released under the MIT License.", f"Copyright (c) 2020 A. Body {flat}", f"MIT License Copyright 2019-2021 Foo, Inc. {flat}", f"© Foo 2020. All rights reserved. {flat}", "Copyright (c) 2021 Foo."]
    found = licenses.recognise(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), licenses.known_licenses(spark))
    assert [r._license for r in found.orderBy("id").collect()] == ["MIT"] * 4 + [None]


def test_chat_windows_hold_every_turn_once(spark):
    marks = r"<turn user> \</turn> \\ end" + "\n</turn>\n\\"
    turns = [(1, i, role, f"{marks} {i} " + "word " * (i * 9 % 200)) for i, role in enumerate(["system"] + ["user", "assistant"] * 60)]
    turns += [(2, None, None, None), (2, 1, "assistant", "long " * 900)]
    found = chat.windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), bpe.default_ranks(), 400, 100)
    rows = sorted(found.filter("conv_id = 1").collect(), key=lambda r: r.at)
    assert len(rows) > 5 and max(r.n_tokens for r in rows) <= 400
    assert [t for r in rows for t in chat.read_turns(r.text[r.fresh_from :])] == [(t[2], t[3]) for t in turns[:121]]
    assert all(next(chat.read_turns(r.text))[0] == "system" for r in rows)
    targets = [chat.unescape(r.text[a:b]) for r in rows for a, b in r.loss]
    assert targets == [t[3] for t in turns[:121] if t[2] == "assistant"]


def test_conversations_are_read_back_in_order(spark):
    turns = [(1, i, "assistant" if i % 2 else "user", f"turn {i} " + "word " * 600) for i in range(12)] + [(None, 0, None, None), (2, 0, "assistant", "")]
    found = queries.formatted_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5))
    by_id = {r.conv_id: r for r in found.collect()}
    said = "".join(f"{role}\n{text}\n" for _, _, role, text in turns[:12])
    assert by_id[1].n_turns == 12 and by_id[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert by_id[1].loss_sha256 == hashlib.sha256("".join(t[3] for t in turns[1:12:2]).encode()).hexdigest()
    assert by_id[None].n_turns == by_id[2].n_turns == 1 and by_id[2].loss_chars == 0


def test_empty_tables_give_empty_results(spark, docs):
    none, texts = docs.limit(0), spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert simhash.keep_first(none).count() == repeats.remove_repeats(none).count() == pii.mask_private(none).count() == 0
    assert decontaminate.drop_leaks(none, none.selectExpr("doc_id as item_id", "text")).count() == 0
    assert licenses.recognise(none, licenses.known_licenses(spark)).count() == chat.windows(texts, bpe.default_ranks()).count() == 0
    model = language.train(*language.sample(none.withColumn("lang", none.spans)))
    assert {r.f.lang for r in docs.select(language.identify(docs.text, model).alias("f")).collect()} == {"und"}
