"""Replaces personal data and secrets by keyed surrogates of the same form.

E-mail addresses, telephone numbers, IPv4 addresses, card numbers, access keys,
secrets and names after a title are found by pattern; what is part of such a
name is replaced in all of the document.  Parts of names have surrogates of
their own, so that a full name and a surname still agree.  A surrogate is a keyed
permutation of the entity within its form: digits stay digits, letters stay
letters of their script and case, vowels and consonants keep their places,
common given names stay within their gender, and card numbers keep a valid
check digit.  One number in several formats, or a name in other case, stays one.  So equal entities get equal surrogates everywhere, and different
ones get different surrogates, without any table.

A surrogate could still be an entity that some document really holds.  Spark
compares all surrogates with all entities; for those that are real, it draws
others until they are neither real nor anyone's surrogate.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from regsnap.llm.storage import stored
from regsnap.llm.text_columns import slices, with_text_column
from regsnap.sources.tables import read_table

#: Given names that tell a gender; a surrogate is another of the same list.
FEMALE = ["Alice", "Amélie", "Andrea", "Anna", "Anne", "Barbara", "Camille", "Carmen", "Catherine", "Charlotte", "Claire", "Cristina", "Elena", "Elizabeth",
          "Emily", "Emma", "Hannah", "Isabel", "Jane", "Jennifer", "Julia", "Karen", "Katharina", "Laura", "Lena", "Linda", "Lucia", "Manon", "Maria", "María",
          "Marie", "Mary", "Monika", "Nathalie", "Patricia", "Petra", "Pilar", "Sabine", "Sarah", "Sofia", "Sophie", "Susan", "Ursula", "Valérie"]
MALE = ["Alejandro", "Andreas", "Antoine", "Antonio", "Carlos", "Charles", "Daniel", "David", "Diego", "François", "Frank", "George", "Hans", "Henri", "James",
        "Jean", "Jens", "John", "Jorge", "Jose", "José", "Juan", "Jürgen", "Klaus", "Louis", "Luis", "Lukas", "Manuel", "Markus", "Michael", "Michel", "Miguel",
        "Nicolas", "Paul", "Pedro", "Peter", "Philippe", "Pierre", "Richard", "Robert", "Stefan", "Thomas", "William", "Wolfgang"]

#: Words that may follow a title, also with a capital, but are no names.
NO_NAMES = ("a an and are at but by can for from had has he her his in is it my no not of on or our she so that the their they this to was we were who will with you your "
            "aber als am auf aus bei das dem den der des die ein eine für hat ich im ist kann mit nicht oder sie sind und uns von war wie wir wird zu "
            "à au aux avec ce dans de du elle en est et il je la le les ma mais ne nous ou par pas pour que qui sa se son sur un une vous "
            "al como con del el ella es está ha lo los las más me muy o para pero por se si sin su una y ya").split()

#: Country codes of telephone numbers.  None in use begins another.
_COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d{0,2})"
_ABROAD = r"(?:\+|00[ \u00a0\u202f]?)"
_DASH = r"[ \u00a0\u202f./-]"
_GAP = rf"(?:{_DASH}| [/–-] |{_DASH}?\(|\){_DASH}?)?"         # between two digits of a number
_TRUNK = rf"(?:{_GAP}\(0\))?"                               # the 0 that is only dialled within the country
_DATE = r"\d\d(?P<dash>[./-])\d\d(?P=dash)(?:19|20)?\d\d(?!(?P=dash)?\d)"
_PHONE = "|".join([
    rf"{_ABROAD}(?:1(?:{_GAP}\d){{10}}|3[34]{_TRUNK}(?:{_GAP}\d){{9}}|(?!1|3[34]){_COUNTRY}{_TRUNK}(?:{_GAP}\d){{6,12}})(?!\w|\.\d)",
    rf"(?<!\d[.,])(?!{_DATE})(?:0[1-9](?:{_DASH}?\d\d){{4}}|\(?0[1-9](?:{_GAP}\d){{7,10}})(?!\w|[.:]\d)",
    rf"(?:[6-9]\d\d{_DASH}\d\d|[89]\d{_DASH}\d{{3}})(?:{_DASH}\d\d){{2}}(?!\w|[.:]\d)",
    r"(?!(?:\d{4}[ -]){3}\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\w)"])

_TITLE = r"(?:Mrs|Mr|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señora|Señor|Sra|Sr)"
_CAPITAL = r"[^\W\d_a-zß-öø-ÿа-џ]"
_NAME = rf"(?!(?i:{'|'.join(NO_NAMES)})(?!\w)|[\w.+-]+@){_CAPITAL}[^\W\d_]*(?!\w)"
_ENTITY = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<access>\b(?:AKIA|ASIA)[0-9A-Z]{16}\b)"
    # what merely follows a colon may be an ordinary word
    r"|\b(?i:password|passwd|secret|token|api[_-]?key)\b[\"']?\s?(?:=\s?[\"']?|:\s?(?:[\"']|(?=[\w+/.~-]*(?:\d|[a-z][A-Z]))))(?P<secret>[\w+/.~-]{6,})"
    r"|(?<![\d.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\d]|\.\d)"
    rf"|(?<![\w+])(?P<phone>{_PHONE})"
    r"|(?<!\w)(?P<card>[2-6](?:[ -]?\d){12,18})(?!\w)"
    rf"|\b{_TITLE}\.? (?P<name>(?:{_CAPITAL}\. ?)*{_NAME}(?:[ -]{_NAME})*)")
_WORD = re.compile(r"(?<!\w)[^\W\d_]+(?!\w)")
#: No entity is in a text without one of these.
_HINT = re.compile(rf"[0-9@=:]|\b{_TITLE}\.? ")


def _number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(map(str, parts)).encode(), key=key, digest_size=16).digest(), "big")


def permute(digits: list[int], bases: list[int], key: bytes, form: str) -> list[int]:
    """A keyed bijection of the mixed-radix numbers with ``bases``: rounds that add
    to one half what a keyed hash makes of the other."""
    if not digits:
        return digits
    middle = len(digits) // 2
    halves, sizes = [], []
    for own, radix in ((digits[:middle], bases[:middle]), (digits[middle:], bases[middle:])):
        value, size = 0, 1
        for d, b in zip(own, radix):
            value, size = value * b + d, size * b
        halves.append(value)
        sizes.append(size)
    for turn in range(8):
        side = turn % 2
        halves[side] = (halves[side] + _number(key, form, turn, halves[1 - side])) % sizes[side]
    out = []
    for value, radix in ((halves[1], bases[middle:]), (halves[0], bases[:middle])):
        for b in reversed(radix):
            value, d = divmod(value, b)
            out.append(d)
    return out[::-1]


@lru_cache(4096)
def alphabet(char: str) -> str:
    """The characters that may stand for a lower-case letter or a digit."""
    for group in ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz"):
        if char in group:
            return group
    start, kind = ord(char) // 128 * 128, unicodedata.category(char)
    if kind[0] not in "LN":
        return char
    same = [chr(i) for i in range(start, start + 128) if unicodedata.category(chr(i)) == kind]
    return "".join(c for c in same if len(c.lower()) == 1 == len(c.upper()) and c.lower() == c and c.upper().lower() == c) if kind == "Ll" else "".join(same)


def disguise(text: str, key: bytes, kind: str) -> str:
    """``text`` with its letters and digits permuted within their groups; case and
    all other characters stay."""
    lower = [c.lower() if len(c.lower()) == 1 else c for c in text]
    if set(lower) <= set("0123456789abcdef") and kind == "secret":
        groups = ["0123456789abcdef"] * len(lower)                      # stays hexadecimal
        text = "".join(lower)
    else:
        groups = [g if c in (g := alphabet(c)) else c for c in lower]
    form = kind + "|" + "|".join(groups)
    chosen = permute([g.index(c) for g, c in zip(groups, lower)], [len(g) for g in groups], key, form)
    return "".join(g[i].upper() if c != low else g[i] for g, i, c, low in zip(groups, chosen, text, lower))


def _check_digit(digits: list[int]) -> int:
    doubled = [d if i % 2 else (2 * d if d < 5 else 2 * d - 9) for i, d in enumerate(reversed(digits))]
    return -sum(doubled) % 10


def _lower(text: str) -> str:
    return "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


_GIVEN = [[_lower(n) for n in names] for names in (FEMALE, MALE)]
_BEGIN = re.compile(rf"(?:{_ABROAD}{_COUNTRY})?[^1-9]*\d?")


def identity(kind: str, value: str) -> str:
    """What all ways to write one entity share: the letters of a name, whatever
    their case, and the digits of a number, whatever stands between them.  Of a
    telephone number, it is those that are also dialled within the country."""
    if kind == "name":
        return _lower(value)
    if kind == "phone":
        value = value[max(_BEGIN.match(value).end() - 1, 0):]
    return "".join(c for c in value if c.isdigit()) if kind in ("card", "phone") else value


def draw(kind: str, own: str, key: bytes) -> str:
    """Another identity of the same form; different ones never get the same one."""
    if kind == "ip":
        return ".".join(map(str, permute([int(x) for x in own.split(".")], [256] * 4, key, kind)))
    if kind == "card":
        digits = [int(c) for c in own]
        new = digits[:1] + permute(digits[1:-1], [10] * (len(digits) - 2), key, f"card{digits[0]}{len(digits)}")
        return "".join(map(str, [*new, (_check_digit(new) + digits[-1] - _check_digit(digits[:-1])) % 10]))
    if kind == "email":
        name, _, top = own.rpartition(".")
        return disguise(name, key, kind) + "." + top
    if kind == "access":
        return own[:4] + disguise(own[4:], key, kind)
    if kind == "phone":
        return own[:1] + disguise(own[1:], key, kind + own[:1])
    if kind == "name":
        for names in _GIVEN:
            if own in names:
                step = 1 + _number(key, names[0]) % (len(names) - 1)        # never stays the same name
                return names[(names.index(own) + step) % len(names)]
        new = disguise(own, key, kind)
        while new in _GIVEN[0] or new in _GIVEN[1]:                     # those stand for each other only
            new = disguise(new, key, kind)
        return new
    return disguise(own, key, kind)


def written(kind: str, value: str, new: str) -> str:
    """The identity ``new`` in the way that ``value`` is written."""
    if kind == "name":
        if len(new) == len(value):
            return "".join(n.upper() if v != _lower(v) else n for n, v in zip(new, value))
        return new.upper() if value.isupper() else new.capitalize() if value[0].isupper() else new
    if kind in ("card", "phone"):
        start = max(_BEGIN.match(value).end() - 1, 0) if kind == "phone" else 0
        left = iter(new)
        return value[:start] + "".join(next(left) if c.isdigit() else c for c in value[start:])
    return new


def surrogate(kind: str, value: str, key: bytes) -> str:
    """Another value of the same form, the same for every way to write it."""
    return written(kind, value, draw(kind, identity(kind, value), key))


def entities(text: str | None) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and value of every entity in ``text``.  Each part of a
    name is one, also where the text mentions it again without a title."""
    if not text or not _HINT.search(text):
        return
    found, names = [], set()
    for match in _ENTITY.finditer(text):
        kind = match.lastgroup
        if kind == "card":
            *digits, last = (int(c) for c in match[kind] if c.isdigit())
            if last != _check_digit(digits):
                continue
        if kind == "name":
            parts = [(*part.span(), kind, part[0]) for part in _WORD.finditer(text, *match.span(kind))]
            names.update(value.lower() for *_, value in parts if len(value) > 1 and value[0].isupper())
            found += parts
        else:
            found.append((*match.span(kind), kind, match[kind]))
    if names:
        again, at = [], 0
        for start, end, *_ in [*found, (len(text), len(text))]:
            again += [(*word.span(), "name", word[0]) for word in _WORD.finditer(text, at, start)
                      if word[0][0].isupper() and word[0].lower() in names]
            at = end
        found = sorted(found + again)
    yield from found


def replace(text: str | None, key: bytes, walked: dict[tuple[str, str], str], known: dict) -> tuple[str | None, int]:
    """``text`` with surrogates, and how many entities it had; a name of several parts is one."""
    parts, at, n, last = [], 0, 0, None
    for start, end, kind, value in entities(text):
        entity = (kind, identity(kind, value))
        new = walked.get(entity) or known.get(entity)
        if new is None:
            if len(known) > 100_000:
                known.clear()
            new = known[entity] = draw(*entity, key)
        new = written(kind, value, new)
        between = text[at:start]
        n += not (kind == last == "name" and between in (" ", "-", ".", ". "))
        parts += [between, new]
        at, last = end, kind
    return ("".join([*parts, text[at:]]) if n else text), n


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 0):
            found = {(kind, identity(kind, value)) for text in part.column(0).to_pylist() for _, _, kind, value in entities(text)}
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], names=["kind", "value"])


def _drawn(frame: DataFrame, key: bytes) -> DataFrame:
    """``frame(kind, value)`` with the surrogate ``now`` that ``key`` gives."""
    def redrawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [draw(k, v, key) for k, v in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())], names=["kind", "value", "now"])
    return frame.select("kind", "value").mapInArrow(redrawn, "kind string, value string, now string")


def real_surrogates(docs: DataFrame, key: bytes, text: str = "text", draws: int = 16) -> DataFrame:
    """``kind, value, now`` of the entities whose first surrogate is an entity of
    the corpus, with the one that they get instead, all as identities.

    A form may have so few values that nearly all are taken.  What has found
    none after ``draws`` draws keeps its first surrogate, which is distinct.
    """
    real = stored(docs.select(F.col(text).cast("string").alias("text")).mapInArrow(_distinct, "kind string, value string").distinct(), "surrogates")
    first = stored(_drawn(real, key), "surrogates")
    entity = real.select("kind", F.col("value").alias("now"))
    taken = entity.unionByName(first.select("kind", "now"))
    waiting = stored(first.join(entity, ["kind", "now"], "left_semi").select("kind", "value"), "surrogates")
    settled = first.limit(0)
    for turn in range(1, draws + 1):
        if not waiting.limit(1).count():
            break
        drawn = _drawn(waiting, key + bytes([turn])).join(taken, ["kind", "now"], "left_anti")
        new = stored(drawn.groupBy("kind", "now").agg(F.min("value").alias("value")).select("kind", "value", "now"), "surrogates")
        settled, taken = settled.unionByName(new), taken.unionByName(new.select("kind", "now"))
        waiting = stored(waiting.join(new, ["kind", "value"], "left_anti"), "surrogates")
    return settled


def with_surrogates(docs: DataFrame, key: bytes, *, text: str = "text", into: str = "private",
                    keep: list[str] | None = None, sent_rows: int = 1_000_000) -> DataFrame:
    """``docs`` with a column ``into``: the ``text`` with surrogates, and ``n``,
    how many entities were replaced.

    Null texts stay null; texts without entities stay as they are.  Titles,
    top-level domains, country codes, and first digits of cards and of national
    telephone numbers stay.  Digits without any separator are a telephone number
    only if they begin with + or 0.  Up to
    ``sent_rows`` exceptions to the plain permutation go to every task; more
    are joined to the documents that hold them.
    """
    kind = StructType([StructField("text", StringType()), StructField("n", LongType())])
    exceptions = stored(real_surrogates(docs, key, text), "surrogates")

    def results(rows: list[tuple[str | None, int]]) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())], names=["text", "n"])

    if exceptions.count() <= sent_rows:
        shared = docs.sparkSession.sparkContext.broadcast({(r.kind, r.value): r.now for r in exceptions.collect()})

        def prepare():
            known: dict = {}
            return lambda texts: results([replace(t, key, shared.value, known) for t in texts.to_pylist()])
        return with_text_column(docs, text, into, kind, prepare, keep)

    entry = StructType([StructField("kind", StringType()), StructField("value", StringType())])
    columns = [c for c in (docs.columns if keep is None else keep) if c.lower() != into.lower()]
    found = stored(with_text_column(docs, text, "__found", ArrayType(entry), lambda: lambda texts: pa.array(
        [[{"kind": k, "value": v} for k, v in {(k, identity(k, v)) for _, _, k, v in entities(t)}] for t in texts.to_pylist()],
        pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))), list(dict.fromkeys([*columns, text])))
        .withColumn("__row", F.monotonically_increasing_id()), "surrogates")
    own = (found.select("__row", F.explode("__found").alias("e")).select("__row", "e.*").join(exceptions, ["kind", "value"])
           .groupBy("__row").agg(F.to_json(F.collect_list(F.array("kind", "value", "now"))).alias("__own")))
    # the exceptions of a text travel in front of it, as one line of JSON
    both = found.join(own, "__row", "left").withColumn("__both", F.when(F.col(text).isNotNull(), F.concat(F.coalesce("__own", F.lit("[]")), F.lit("\n"), F.col(text))))

    def apart(texts: pa.Array) -> pa.Array:
        rows = []
        for both in texts.to_pylist():
            head, _, body = both.partition("\n") if both is not None else ("[]", "", None)
            rows.append(replace(body, key, {(k, v): now for k, v, now in json.loads(head)}, {}))
        return results(rows)
    return with_text_column(both, "__both", into, kind, lambda: apart, columns)


def documents_with_surrogates(spark: SparkSession, folder: str, key: bytes = b"documents") -> DataFrame:
    """All documents with their personal data and secrets replaced."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return with_surrogates(docs, key, keep=["doc_id"]).select("doc_id", "private.text", F.col("private.n").alias("n_replaced"))
