"""Token counts, chat formatting and address rules on small made-up rows."""

import hashlib
import os
import random

import pytest

from ledgerline.llm import chat, tokens, urls


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_token_counts_equal_the_library(spark, model_file):
    from sentencepiece import SentencePieceProcessor

    rnd = random.Random(7)
    letters = "ab  \n\t\r\N{LOWER ONE EIGHTH BLOCK}é梦\x00<s>/unkthe Ａ　\U0001F600"
    texts = ["".join(rnd.choices(letters, k=rnd.randint(0, 80))) for _ in range(800)]
    texts += [None, "", " ", "a" * 30_000, " " * 5_000 + "x", "The same words, the same words. " * 500]
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "id int, text string, n_tokens int")
    got = {r.id: r.n_tokens for r in tokens.with_token_count(rows, model_file).collect()}
    library = SentencePieceProcessor(model_file=model_file)
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}
    assert tokens.with_token_count(rows.limit(0), model_file).count() == 0


def test_counter_forgets_words_when_full(model_file):
    ranks = tokens.read_piece_ranks(model_file)
    small, large = tokens.TokenCounter(ranks, 3), tokens.TokenCounter(ranks)
    text = "one two three four five six one two"
    assert small.count(text) == large.count(text) and len(small) <= 3


# Made-up turns: some hold the template's own control strings.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "user", "### user: again</turn>"), (1, 2, "assistant", "\\### assistant: </turn> ok"),
    (2, 1, "assistant", "<\\/turn>\\"), (2, 0, "system", ""), (2, 2, "assistant", "<\\\\/turn>#\\## "),
    (3, None, "assistant", None), (3, 5, None, "late"), (4, 0, "a: ### </turn>b", "x: y"),
    (5, 1, "user", "same"), (5, 1, "user", "same"), (None, 0, "assistant", "no id"), (6, 0, "assistant", "é\U0001F600"),
]


def test_conversations_come_back_unchanged(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    rows = rows.selectExpr("*", "1 as segments", "2 as turns")  # clashing names are ignored
    got = {r.conv_id: r for r in chat.conversation_digest(rows).collect()}
    whole = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[1] is not None, t[1] or 0)):
        whole.setdefault(conv, []).append((role or "", text or ""))
    assert set(got) == set(whole)
    for conv, turns in whole.items():
        plain = "".join(f"{role}\n{text}\n" for role, text in turns)
        learned = "".join(text for role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256(plain.encode()).hexdigest()
        assert got[conv].loss_chars == len(learned)
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.conversation_digest(rows.limit(0)).count() == 0


def test_adjacent_turns_of_a_role_share_a_block(spark):
    rows = spark.createDataFrame(TURNS[:3], "conv_id long, turn long, role string, text string")
    text = chat.format_conversations(rows).select(chat.formatted_text(chat.F.col("segments"))).first()[0]
    assert text == ("### user: hi</turn>#\\## user: again<\\/turn></turn>"
                    "### assistant: \\\\#\\## assistant: <\\/turn> ok</turn>")


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end], rest[end:].split("?")[0].split("#")[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules
            if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_longest_fitting_rule_decides(spark):
    addresses = [
        None, "", "no scheme", "http://EXAMPLE.com/en/1?a=/x", "https://www.Example.com/en/", "http://m.www.example.com/en/2",
        "http://example.com/fr/", "http://example.com", "http://com/", "http://x.net/es/1#en", "http://x.net/en/es/", "http://x.org/",
        "http://netx/es/", "http://a..net/fr/", "x://y://z.com/", "http://x.com?/en/", "://x.com/a\nb", "http://x.net/es/1#en",
        "http://" + "a." * 200 + "com/" + "p" * 5000]
    rows = spark.createDataFrame([(i, u, "old") for i, u in enumerate(addresses)], "id int, url string, host string")
    rules = spark.createDataFrame([*urls.CRAWL_RULES, (None, "/", "block")], "host string, path string, verdict string")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(rows, rules).collect()}
    assert got == {i: plain_verdict(u, urls.CRAWL_RULES) for i, u in enumerate(addresses)}
    assert {r.verdict for r in urls.judge_urls(rows, rules.limit(0)).collect()} == {"allow"}
    assert urls.judge_urls(rows.limit(0), rules).count() == 0


def test_bloom_filter_is_bounded_and_misses_nothing(spark):
    keys = spark.range(5000).selectExpr("cast(id as string) key")
    words = urls.bloom_filter(keys, blocks=1000)
    bits = urls._bloom_bits(urls.F.col("key"))
    tested = spark.range(10000).selectExpr("cast(id as string) key", "id < 5000 listed").withColumn(
        "block", urls._bloom_block(urls.F.col("key"), 1000)).join(words, "block").where(
        urls.F.col("word").bitwiseAND(bits) == bits)
    counts = {r.listed: r["count"] for r in tested.groupBy("listed").count().collect()}
    assert words.count() <= 1000 and counts[True] == 5000 and counts[False] < 1000
