"""Long system turns, large benchmarks and token ids. All texts are made up for the tests."""

import random
import re

import tiktoken

from cirrus.llm import bpe, chat, decontaminate, licenses, queries


def test_a_long_system_turn_does_not_multiply_the_output(spark):
    ranks = bpe.default_ranks()
    rules = "Answer in short sentences. " * 800
    turns = [(1, 0, "system", rules)] + [(1, i, ("user", "assistant")[i % 2], f"turn {i} says so") for i in range(1, 201)]
    turns += [(1, 201, "assistant", "long answer " * 900), (1, 202, "user", "thanks")]
    found = chat.windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), ranks, 500, 100).orderBy("at").collect()
    read = [list(chat.read_turns(w.text[w.fresh_from :])) for w in found]
    assert [t for w in read for t in w] == [(t[2], t[3]) for t in turns]
    encoding = tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    above = [w for w, own in zip(found, read) if len(encoding.encode_ordinary(w.text)) > 500]
    assert [len(list(chat.read_turns(w.text))) for w in above] == [1, 1]
    assert sum(len(w.text) for w in found) < 3 * sum(len(t[3]) + 40 for t in turns)
    targets = [chat.unescape(w.text[a:b]) for w in found for a, b in w.loss]
    assert targets == [t[3] for t in turns if t[2] == "assistant"]


def test_leaks_match_a_search_of_all_windows(spark):
    pick = random.Random(5)
    vocabulary = ["one", "Two", "three,", "été", "4", "--", "x"]
    items = [(f"q{i}", " ".join(pick.choices(vocabulary, k=pick.choice([0, 1, 3, 9, 10, 11, 25])))) for i in range(30)] + [("q0", None), (None, "two 4 x")]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randrange(40))) for _ in range(60)]
    texts += [f"before {pick.choice(items[:30])[1]}! After" for _ in range(40)] + [None, ""]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    for row in found:
        own, hit, names = words(row.text), set(), set()
        for name, text in items:
            item = words(text)
            width = min(10, len(item))
            for a in range(len(item) - width + 1 if item else 0):
                for b in range(len(own) - width + 1):
                    if own[b : b + width] == item[a : a + width]:
                        hit |= set(range(b, b + width))
                        names.add(name or "")
        assert (row._leaks.n_words, row._leaks.n_hit, row._leaks["items"]) == (len(own), len(hit), sorted(names))


def test_token_ids_are_those_of_the_tokenizer(spark):
    ranks = bpe.default_ranks()
    encoding = tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(2)
    pieces = ["word", " the", "été", "  ", "\n\n", "42", "don't", "\U0001f600", "日本語", "<|endoftext|>", "\t", "á", "..."]
    texts = ["".join(pick.choices(pieces, k=30)) for _ in range(50)] + ["", None, "many different w" + " ".join(map(str, range(200_000)))]
    found = bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks).collect()
    assert {r.doc_id: r.token_ids for r in found} == {i: encoding.encode_ordinary(t or "") for i, t in enumerate(texts)}


def test_licences_of_rows_that_share_an_id_stay_apart(spark):
    known = spark.createDataFrame([("short", "Do what you like."), ("long", "You may copy this,\nbut not sell it.")], "license string, text string")
    texts = [(1, "do WHAT you like"), (1, "Notes\nDo what you like.\n"), (None, "you may copy this but not sell it"), (None, None), (2, "")]
    found = queries.found_licenses(spark.createDataFrame(texts, "doc_id long, text string"), known)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [(1, "short", ["short"]), (1, None, ["short"]), (None, "long", ["long"]), (None, None, []), (2, None, [])], key=repr
    )
    assert licenses.recognise(known.limit(0), known).count() == 0
