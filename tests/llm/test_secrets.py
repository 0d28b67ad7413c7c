"""All credentials here are made up for the tests."""

import hashlib
from math import log10

from tests.llm.made_up import documents
from tidelog.llm.secrets import COMMON_WORDS, find_spans, guess_cost, mask_secrets, masked, scan, word_ranks

KEY = "AKIA" + "Q7" * 8
TEXTS = [None, "", "no secrets here", f'token = "{"0a1b2c3d" * 5}" and {KEY}', "secret: token: abcdefghij", "passſword=abcdefgh",
         "PASSWORD='letmein2019'", "pwd: xK9$mQ2!vL.", "é" * 9 + " api-key=short", "f" * 31 + " " + "f" * 32, "api_key=" + "Zq8/" * 2000]


def test_spans_of_base_patterns():
    assert find_spans(TEXTS[3]) == [("assign", 0, 49), ("hex", 9, 49), ("guess", 9, 49), ("access", 55, 75)]
    assert find_spans(TEXTS[4]) == []  # the match that comes first, "secret: token", is too short
    assert find_spans(TEXTS[6]) == [("assign", 0, 21)]  # easily guessed, so no more than an assignment
    assert find_spans(TEXTS[7]) == [("guess", 5, 15)]
    assert find_spans(TEXTS[9]) == [("hex", 32, 64)]


def test_quoted_values_are_priced_whole():
    for text, value in (('password = "violet kettle sparrow anchor"', "violet kettle sparrow anchor"),
                        ("passphrase: 'Xk9 vvQ2 77pLm'", "Xk9 vvQ2 77pLm"), ("pwd: k$9Zq!v", "k$9Zq!v")):
        start = text.index(value)
        assert find_spans(text) == [("guess", start, start + len(value))]
        assert masked(text) == text.replace(value, "[secret]")
    assert masked('secret = "Zq8vTr5w kX2 p" # x') == 'secret = "[secret]" # x'  # an assignment up to the first space
    assert find_spans('pwd = "password 2019"\npwd = "open\nxK9$mQ2!vL"') == []


def test_cheapest_segmentation():
    easy = ["password", "P@ssw0rd", "qwertyuiop", "aaaaaaaaaaaa", "abcabcabc", "12/03/1999", "dragon2019"]
    assert all(guess_cost(v) < 7 for v in easy) and guess_cost("") == 0
    assert guess_cost("xK9$mQ2!vL") > 13
    assert guess_cost("dragonmonkey") < guess_cost("dragonmonkez") < guess_cost("drqgonmonkez")
    assert guess_cost("Zq8/" * 5000) < 12  # a long repeat, and in linear time


def test_repeats_and_walks_may_end_anywhere():
    # The last letter of the repeat or walk is also the first of the word.
    assert guess_cost("aaaaaaaaadmin") < guess_cost("aaaaaaaaa") + guess_cost("dmin")
    assert guess_cost("aaaaaaaaadmin") <= guess_cost("aaaaaaaa") + guess_cost("admin") + 1e-9
    assert guess_cost("zxcvbnmonkey") <= guess_cost("zxcvbn") + guess_cost("monkey") + 1e-9
    assert guess_cost("abcabcabcabcookie") <= guess_cost("abcabcabcab") + guess_cost("cookie") + 1e-9


def test_every_document_has_a_row(spark):
    rows = {r["doc_id"]: r for r in scan(documents(spark, TEXTS)).collect()}
    assert len(rows) == len(TEXTS)
    assert (rows[3]["n_assign"], rows[3]["n_access"], rows[3]["n_hex"]) == (1, 1, 1)
    assert rows[3]["base_sha256"] == hashlib.sha256(b"assign:0:49,hex:9:49,access:55:75").hexdigest()
    assert rows[0]["spans"] == "" and rows[0]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_masking_leaves_the_rest(spark):
    assert masked(TEXTS[3]) == 'token = "[secret]" and [secret]'
    docs = documents(spark, TEXTS)
    out = {r["doc_id"]: r for r in mask_secrets(docs).collect()}
    assert mask_secrets(docs).columns == docs.columns
    assert [out[i]["text"] for i in (0, 1, 2)] == TEXTS[:3] and out[7]["text"] == "pwd: [secret]."
    assert out[7]["n_chars"] == len("pwd: [secret].") and out[2]["n_chars"] == len(TEXTS[2])


def test_repeats_of_long_units_are_cheap():
    # Made-up values: a unit costs what it costs once, plus a little for its length and count.
    for unit in ("abxqz", "k7Qp!vw", "0x9fQ2mLw8Zr"):
        once = sum(log10(10 if c.isdigit() else 26 if c.isalpha() else 33) for c in unit)
        assert guess_cost(unit * 3, {}) < once + 2 and guess_cost(unit * 40, {}) < once + 3
    assert guess_cost("k7Qp!vwz8#Lm2", {}) > 12


def test_words_of_the_documents_are_no_secrets(spark):
    # A made-up leak that every text repeats: it must not become a common word.
    texts = [f"wonderful straße необходимо required {'the ' * 3} secret: qzxvkwpj" for _ in range(12)] + [None, "", "seldom"]
    docs = documents(spark, [*texts, "passphrase: wonderful", "pwd: необходимо", "pwd: gkzvwqxh"])
    ranks = word_ranks(docs)
    assert ranks["the"] == len(COMMON_WORDS) + 1 and {"straße", "wonderful", "required"} < set(ranks)
    assert not {"qzxvkwpj", "seldom"} & set(ranks)
    found = {r["doc_id"]: r["spans"] for r in scan(docs).collect()}
    assert [found[i] for i in (12, 13, 15, 16, 17)] == ["", "", "", "", "guess:5:13"] and "guess" in found[0]
    assert mask_secrets(docs).filter("doc_id in (15, 17)").orderBy("doc_id").collect()[0]["text"] == "passphrase: wonderful"
    assert word_ranks(docs.limit(0)).keys() == set(COMMON_WORDS)
    assert set(word_ranks(docs, words=3)) - set(COMMON_WORDS) == {"the"}  # the next level holds more than two words


def test_costs_equal_the_least_over_all_segmentations():
    """Words and brute force only: every way to cut a value, priced one by one."""
    ranks, plain = {"cat": 3, "cater": 40, "term": 7, "era": 900}, log10(26)

    def cheapest(value):
        best = log10(5) + plain * len(value) if value else 0.0
        for end in range(1, len(value) + 1):
            head = value[:end]
            span = min(plain * end, log10(ranks[head] + 1) if head in ranks else 99)
            best = min(best, log10(5) + span + cheapest(value[end:]))
        return best

    for value in ("caterm", "caterma", "xcatera", "catcaterm", "termera", "zkqcat", "eracatx", "mzkwq"):
        assert abs(guess_cost(value, ranks) - cheapest(value)) < 1e-9
