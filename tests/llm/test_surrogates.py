import re

from leadfunnel.llm import surrogates
from leadfunnel.llm.surrogates import _check_digit, mentions, replace_personal_data, settled, surrogate

KEY = b"key of the tests"
# All personal data here is made up for the tests.
TEXTS = [
    "Write to Jane.Doe@mail.example.com or call +1 (523) 555-1055 today.",
    "jane.doe@mail.example.com, card 4111 1111 1111 1111, from 152.143.123.131.",
    "Mr. Walker met Maria Walker; later Ms Walker left. Елена Петрова too.",
    "Account DE89 3704 0044 0532 0130 00, tax 078-05-1120, phone 523-555-1055.",
    "On 2020-01-02 version 1.2.3 had 123456 users, token 24be64439e3e49cf46b2d7c90f3602a3d0b907ff.", None, "", "plain text",
]


def test_what_is_found():
    kinds = [[m[2] for m in mentions(t)] for t in TEXTS]
    assert kinds == [["email", "phone"], ["email", "card", "ip"], ["surname", "given", "surname", "surname", "given", "surname"],
                     ["iban", "tax", "phone"], [], [], [], []]


# Made-up numbers side by side.
NEIGHBOURS = {
    "Des +1 (826) 555-4081 190.137.223.204 du": ["phone +1 (826) 555-4081", "ip 190.137.223.204"],
    "de. +1 (843) 555-7672 170.106.47.218 Et": ["phone +1 (843) 555-7672", "ip 170.106.47.218"],
    "Éçan 7536784127813050 4845168114407329 èaique": ["card 4845168114407329"],
    "Esanwh 2353820953013749 4550997810720808 thheed": ["card 4550997810720808"],
    "at 4845168114407329 and on 161.17.88.162 too": ["card 4845168114407329", "ip 161.17.88.162"],
    "523-555-1055 523-555-1056": ["phone 523-555-1055", "phone 523-555-1056"],
    "01 23 45 67 89 01 98 76 54 32": ["phone 01 23 45 67 89", "phone 01 98 76 54 32"],
    "523-555-1055 4111 1111 1111 1111": ["phone 523-555-1055", "card 4111 1111 1111 1111"],
    "523-555-1055 12@example.com": ["phone 523-555-1055", "email 12@example.com"],
    "523-555-1055 12345678": ["phone 523-555-1055"],
}


def test_neighbouring_numbers_are_told_apart():
    assert {t: [f"{kind} {t[start:end]}" for start, end, kind, _ in mentions(t)] for t in NEIGHBOURS} == NEIGHBOURS


# Sentences about made-up people, with the names in them.
PEOPLE = {
    "Maria Walker came. Walker said that Walker's dog, not a Walkerton one, likes Maria.": "Maria Walker Walker Walker Maria",
    "John McDonald left; McDonald's car stayed.": "John McDonald McDonald",
    "John Fitzgerald Kennedy spoke. Then Kennedy rested.": "John Fitzgerald Kennedy Kennedy",
    "John F. Kennedy and John O'Brien met. O'Brien won.": "John Kennedy John O'Brien O'Brien",
    "Before that, Petrova slept. Dr. Anna Petrova-Smith woke; Smith too.": "Petrova Anna Petrova Smith Smith",
    "Frau von der Leyen, Herr Dr. Braun, Mr. Walker Dr. Adams, Jean Dvořák": "Leyen Braun Walker Adams Jean Dvořák",
    "Write to Walker@example.com, Ms Walker!": "Walker@example.com Walker",
}


def test_names_are_found_whole_and_wherever_they_are_repeated():
    assert {t: " ".join(t[start:end] for start, end, _, _ in mentions(t)) for t in PEOPLE} == PEOPLE


def test_surrogates_keep_type_format_and_identity(spark):
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 0), (None, TEXTS[1], 1)],
                               "doc_id long, text string, key int")
    rows = replace_personal_data(df, KEY).collect()
    assert len(rows) == len(TEXTS) + 2
    out = {r["doc_id"]: r["text"] for r in rows}
    for i, text in enumerate(TEXTS):
        found = list(mentions(text))
        assert next(r["n_replaced"] for r in rows if r["doc_id"] == i) == len(found)
        assert [m[2] for m in mentions(out[i])] == [m[2] for m in found]
        for start, end, _, _ in found:
            assert text[start:end] not in out[i]
    assert all(out[i] == TEXTS[i] for i in range(4, 8))
    email = re.search(r"\S+@\S+\.com", out[0])[0]
    assert email in out[1] and out[None] == out[1]
    assert re.search(r"\+\d \(\d{3}\) \d{3}-\d{4} today", out[0])
    card = re.search(r"card ([\d ]{19}),", out[1])[1].replace(" ", "")
    assert _check_digit(card[:-1]) == card[-1]
    names = re.fullmatch(r"Mr\. (\w+) met (\w+) (\w+); later Ms (\w+) left\. (\w+) (\w+) too\.", out[2]).groups()
    assert names[0] == names[2] == names[3] and names[1] in surrogates.GIVEN_NAMES["f", "latin"]
    assert names[4] in surrogates.GIVEN_NAMES["f", "cyrillic"] and surrogates.script_of(names[5]) == "cyrillic"
    assert replace_personal_data(df.limit(0), KEY).collect() == []


NAMES = ["Name" + "".join(chr(97 + i // 26**k % 26) for k in range(3)) for i in range(1500)]


def test_shared_surrogates_are_drawn_again(spark, tmp_path):
    real = [*NAMES, surrogate("surname", NAMES[0], 0, KEY)]  # the last name is the first surrogate of another one
    found = settled(spark.createDataFrame([("surname", n) for n in real], "kind string, value string"), KEY, str(tmp_path)).collect()
    new = [r["new"] for r in found]
    assert len(set(new)) == len(real) == len(found) and not set(new) & set(real)
    assert next(r["draw"] for r in found if r["value"] == NAMES[0]) > 0


def test_texts_follow_the_draws(spark):
    first = {}
    pair = next((first[s], n) for n in NAMES if first.setdefault(s := surrogate("surname", n, 0, KEY), n) != n)
    df = spark.createDataFrame([(i, f"Dr. {n} wrote.") for i, n in enumerate([*pair, "Adams", pair[0]])], "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in replace_personal_data(df, KEY).collect()}
    assert out[0] == out[3] and len(set(out.values())) == 3
