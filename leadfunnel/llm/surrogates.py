"""Personal data replaced by surrogates that look and behave alike.

Addresses, numbers and names of people are detected, and each distinct value
gets a surrogate derived from it with a secret key: an e-mail address becomes
another address, a card number another valid one, a woman's name in Cyrillic
another woman's name in Cyrillic. The format of each mention stays. One value
has the same surrogate everywhere, so texts that speak of the same person still
do. Surrogates that two values share, or that are someone's real value, are
found by comparing all values and are drawn again until there are none.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from .storage import corpus_table, run_folder, stored

# Common given names by gender and script.
GIVEN_NAMES = {
    ("f", "latin"): "Anna Maria Emma Sophie Julia Laura Sarah Elena Carmen Isabel Claire Camille Ingrid Helga Emily Olivia Mary Linda "
                    "Susan Jennifer Patricia Elizabeth Barbara Jessica".split(),
    ("m", "latin"): "John James Robert Michael William David Thomas Peter Paul Jean Pierre Louis Hans Karl Stefan Jürgen Carlos José "
                    "Juan Miguel Antonio Daniel Richard George".split(),
    ("f", "cyrillic"): "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия".split(),
    ("m", "cyrillic"): "Иван Пётр Сергей Алексей Дмитрий Андрей Михаил Николай Владимир Павел".split(),
    ("f", "greek"): "Μαρία Ελένη Αικατερίνη Βασιλική Σοφία Άννα".split(),
    ("m", "greek"): "Γιώργος Γιάννης Δημήτρης Νίκος Παναγιώτης Κώστας".split(),
}
SYLLABLES = {"latin": "ba be bo da de do fa fe ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va ve".split(),
             "cyrillic": "ба бе бо да де до ка ко ла ло ма мо на но ра ро са со та то ва во".split(),
             "greek": "βα βο δα δο κα κο λα λο μα μο να νο ρα ρο σα σο τα το".split()}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()

EDGE, OPEN = r"(?<![0-9A-Za-z])", r"(?![0-9A-Za-z])"
LETTERS = [chr(c) for c in (*range(0x530), *range(0x1E00, 0x2000))]
UPPER, LOWER = "".join(filter(str.isupper, LETTERS)), "".join(filter(str.islower, LETTERS))
# A word with a capital first and small letters: McDonald, O'Brien, but not the end of "Walker's".
NAME_WORD = rf"[{UPPER}](?=[{UPPER}'’]*[{LOWER}])(?:[{UPPER}{LOWER}]|['’](?=[{UPPER}]|[{LOWER}]{{3}}))+"
# What can stand before a word of a name: initials and small words.
JOINTS = rf"(?:(?:[{UPPER}]\.|van|von|der|den|de|del|della|di|da|dos|du|la|le) ?)*"
ALL_GIVEN = {n for names in GIVEN_NAMES.values() for n in names}
GIVEN = "|".join(sorted(ALL_GIVEN))
TITLED = "|".join(TITLES)
NAME_PART = rf"{JOINTS}(?!(?:{TITLED})\b){NAME_WORD}"
PATTERN = re.compile("|".join([
    r"(?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})",
    rf"(?P<ip>{EDGE}(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){{3}}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?[0-9A-Za-z]))",
    rf"(?P<iban>{EDGE}[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?{OPEN})",
    rf"(?P<card>{EDGE}[3-6][0-9]{{3}}(?:[ -]?[0-9]{{4}}){{2}}[ -]?[0-9]{{1,7}}{OPEN})",
    rf"(?P<tax>{EDGE}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{OPEN})",
    rf"(?P<phone>(?:\+|{EDGE})(?:[0-9]{{1,3}}[ .-]?)?(?:\([0-9]{{1,4}}\)|[0-9]{{2,4}})(?:[ ./-]?[0-9]{{2,8}}){{1,4}}{OPEN})",
    rf"\b(?:(?P<given>{GIVEN})|(?:{TITLED})\b\.?) (?P<names>{NAME_PART}(?:[ -]{NAME_PART})*)",
]))
PHONE_DIGITS = range(9, 16)
SPACES = re.compile("[ -]")
NAME_WORDS = re.compile(NAME_WORD)
WHOLE_NAME_WORDS = re.compile(rf"(?<![^\W_]){NAME_WORD}(?![^\W_])")
# Places in a phone match where another number can begin.
BREAKS = re.compile("[ /](?=[0-9])")
DIGITS = re.compile("[0-9]+")
# Every match of PATTERN contains a match of one of these, which are found much faster.
HINTS = [re.compile(p) for p in ("@", "[0-9](?:[^0-9]{0,2}[0-9]){3}", "[A-Z][A-Z][0-9]", f"(?:{GIVEN}|{TITLED})[. ]")]

Mention = tuple[int, int, str, str]  # start, end, kind, value


def script_of(word: str) -> str:
    return "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "greek" if "Ͱ" <= word[0] <= "Ͽ" else "latin"


def _digits(text: str) -> str:
    return "".join(DIGITS.findall(text))


def _phone_ends(text: str, m: re.Match) -> list[int]:
    """Where a phone number that begins like the match can end, from left to right."""
    ends = [*(b.start() for b in BREAKS.finditer(text, m.start(), m.end())), m.end()]
    return [end for end in ends if len(_digits(text[m.start():end])) in PHONE_DIGITS]


def _phone_end(text: str, m: re.Match) -> int | None:
    """The end of the phone number at a match, which can run into the entity behind it; None if there is no phone number."""
    ends = _phone_ends(text, m)
    for b in BREAKS.finditer(text, m.start(), m.end()):
        follower = PATTERN.match(text, b.end())
        if not follower:
            continue
        kind, complete = follower.lastgroup, b.start() in ends
        if kind == "phone":
            apart = complete and _phone_ends(text, follower)
        else:
            # Groups of a phone number can look like a card or tax number, but then they end with it.
            apart = complete or kind in ("email", "ip") or follower.end() > m.end()
        if apart:
            return b.start() if complete else None
    return ends[-1] if ends else None


def _named(start: int, name: str) -> Mention:
    return start, start + len(name), "given" if name in ALL_GIVEN else "surname", name


def _marked(text: str) -> Iterator[Mention]:
    """Personal data that its form or the words before it give away."""
    at = 0
    while m := PATTERN.search(text, at):
        kind, at = m.lastgroup, m.end()
        if kind == "names":
            if m["given"]:
                yield _named(m.start("given"), m["given"])
            yield from (_named(word.start(), word[0]) for word in NAME_WORDS.finditer(text, m.start("names"), m.end()))
        elif kind in ("email", "ip"):
            yield m.start(), m.end(), kind, m[0].lower()
        elif kind == "iban":
            yield m.start(), m.end(), kind, SPACES.sub("", m[0])
        elif kind != "phone":
            yield m.start(), m.end(), kind, _digits(m[0])
        elif end := _phone_end(text, m):
            yield m.start(), end, kind, _digits(text[m.start():end])
            at = end
        else:
            at = DIGITS.search(text, m.start()).end()


def mentions(text: str | None) -> Iterator[Mention]:
    """Personal data in a text, from left to right. Equal values are one entity, however they are written.

    The names of a person are found wherever the text repeats them, also alone.
    """
    if not text or not any(hint.search(text) for hint in HINTS):
        return
    found = list(_marked(text))
    names = {value for _, _, kind, value in found if kind in ("given", "surname")}
    if names:
        found += [_named(word.start(), word[0]) for word in WHOLE_NAME_WORDS.finditer(text) if word[0] in names]
        found.sort(key=lambda m: (m[0], -m[1]))
    at = 0
    for m in found:
        if m[0] >= at:
            yield m
            at = m[1]


class Dice:
    """Keyed numbers that depend on an entity and on how often it was drawn before."""

    def __init__(self, key: bytes, kind: str, value: str, draw: int):
        self.key, self.name, self.pool, self.turn = key, f"{kind}\0{value}\0{draw}".encode(), b"", 0

    def below(self, n: int) -> int:
        if len(self.pool) < 8:
            self.pool += hmac.digest(self.key, self.name + b"\0%d" % self.turn, "sha256")
            self.turn += 1
        number, self.pool = int.from_bytes(self.pool[:8], "big"), self.pool[8:]
        return number % n


def _check_digit(digits: str) -> str:
    """The digit that makes a card number valid."""
    doubled = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _letters(value: str, dice: Dice) -> str:
    """Letters for letters and digits for digits; all else stays."""
    return "".join(chr(97 + dice.below(26)) if c.isalpha() else str(dice.below(10)) if c.isdigit() else c for c in value)


def _given(value: str, key: bytes) -> str:
    """The next name of the same gender and script in a keyed order, so that no two names meet."""
    names = next(n for n in GIVEN_NAMES.values() if value in n)
    order = sorted(names, key=lambda n: hmac.digest(key, n.encode(), "sha256"))
    return order[(order.index(value) + 1) % len(order)]


def surrogate(kind: str, value: str, draw: int, key: bytes) -> str:
    """The surrogate of a value at its `draw`-th draw."""
    dice = Dice(key, kind, value, draw)
    number = lambda n: "".join(str(dice.below(10)) for _ in range(n))
    if kind == "given":
        return _given(value, key)
    if kind == "surname":
        return "".join(SYLLABLES[script_of(value)][dice.below(len(SYLLABLES[script_of(value)]))] for _ in range(3 + draw // 4)).capitalize()
    if kind == "email":
        name, _, domain = value.partition("@")
        host, _, end = domain.rpartition(".")
        return f"{_letters(name, dice)}@{_letters(host, Dice(key, 'domain', domain, 0))}.{end}"
    if kind == "ip":
        return ".".join(str(1 + dice.below(254)) for _ in range(4))
    if kind == "iban":
        return value[:2] + "".join(str(dice.below(10)) if c.isdigit() else chr(65 + dice.below(26)) for c in value[2:])
    if kind == "card":
        body = value[0] + number(len(value) - 2)
        return body + (_check_digit(body) if _check_digit(value[:-1]) == value[-1] else number(1))
    return str(1 + dice.below(9)) + number(len(value) - 1)


def written_like(mention: str, kind: str, value: str) -> str:
    """Write a surrogate in the format of the mention that it replaces."""
    if kind not in ("iban", "card", "tax", "phone"):
        return value
    signs = iter(value)
    return "".join(next(signs) if c.isalnum() else c for c in mention)


def rewrite(text: str | None, drawn: dict[str, int], key: bytes) -> tuple[str | None, int]:
    """The text with surrogates, and their number. `drawn` has the draws of values that were drawn more than once."""
    parts, at, n = [], 0, 0
    for start, end, kind, value in mentions(text):
        parts += [text[at:start], written_like(text[start:end], kind, surrogate(kind, value, drawn.get(f"{kind}:{value}", 0), key))]
        at, n = end, n + 1
    return (text if not n else "".join([*parts, text[at:]])), n


def _udf(returns: str, of: Callable) -> Callable:
    @pandas_udf(returns)
    def apply(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
        return pd.Series([of(*x) for x in zip(a, b, c)])

    return apply


def settled(entities: DataFrame, key: bytes, folder: str) -> DataFrame:
    """Draw surrogates for the distinct (kind, value) rows until all differ from each other and from every real value."""
    draw = _udf("string", lambda kind, value, draw: surrogate(kind, value, int(draw), key))
    current = stored(entities.withColumn("draw", F.lit(0)).withColumn("new", draw("kind", "value", "draw")), folder, "drawn-0")
    real, turn = entities.select("kind", F.col("value").alias("new"), F.lit(True).alias("real")), 0
    while True:
        # Given names change places with each other, which keeps them distinct.
        first = current.where("kind != 'given'").groupBy("kind", "new").agg(F.min("value").alias("first"), F.count(F.lit(1)).alias("n"))
        taken = first.join(real, ["kind", "new"], "left").where("n > 1 or real").select("kind", "new", "first", "real")
        taken = stored(taken, folder, f"taken-{turn}")
        if taken.isEmpty():
            return current
        turn += 1
        again = F.col("real") | (F.col("first") != F.col("value"))
        redrawn = current.join(taken, ["kind", "new"], "left").withColumn("draw", F.col("draw") + F.coalesce(again, F.lit(False)).cast("int"))
        current = stored(redrawn.select("kind", "value", "draw", F.when(again, draw("kind", "value", "draw")).otherwise(F.col("new")).alias("new")),
                         folder, f"drawn-{turn}")


def _entities(text: Column) -> Column:
    @pandas_udf("array<struct<kind:string,value:string>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "value": v} for k, v in sorted({m[2:] for m in mentions(t)})] for t in texts], dtype=object)

    return of(text)


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in `text` of `docs` (doc_id, text, ...) by surrogates, and add their number as `n_replaced`.

    Equal keys give equal surrogates for the same set of texts. Missing texts
    stay missing. Rows are kept, repeated ones too, with all their columns; a
    column named `n_replaced` is replaced.
    """
    folder = run_folder(docs.sparkSession, "surrogates")
    row_key = F.xxhash64("doc_id", "text")
    found = stored(docs.select(row_key.alias("key"), F.explode(_entities(F.col("text"))).alias("e")).select("key", "e.*"), folder, "mentions")
    drawn = settled(found.select("kind", "value").distinct(), key, folder).where("draw > 0")
    # Only texts with values that were drawn again need to be told; all others follow from the key.
    told = stored(found.join(drawn, ["kind", "value"]).groupBy("key").agg(F.map_from_entries(F.collect_set(
        F.struct(F.concat_ws(":", "kind", "value"), "draw"))).alias("drawn")), folder, "told")

    @pandas_udf("text string, n_replaced long")
    def rewritten(texts: pd.Series, draws: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([rewrite(t, dict(d) if d is not None else {}, key) for t, d in zip(texts, draws)], columns=["text", "n_replaced"])

    kept = [c for c in docs.columns if c != "n_replaced"]
    rows = docs.select(F.struct(*kept).alias("row"), row_key.alias("key")).join(told, "key", "left")
    out = rows.select("row", rewritten("row.text", "drawn").alias("out"))
    return out.select(*[F.col("out.text" if c == "text" else f"row.{c}").alias(c) for c in kept], "out.n_replaced")


# Whoever knows the key can test guesses of the real values, so production runs pass a secret one.
EXAMPLE_KEY = hashlib.sha256(b"an example key").digest()


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents of the corpus with surrogates in place of personal data."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, EXAMPLE_KEY)
