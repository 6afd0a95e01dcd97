"""Personal data replaced by surrogates: keyed, of the same type, and one for each original.

An e-mail address becomes another address, a card number another number with the same kind of
check digit, a woman's name another woman's name in the same script. The same original always
gets the same surrogate, in all documents, and two originals never share one. Surrogates are
derived from a secret key; where two collide, or one equals a value that the documents hold,
another is derived.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.llm.texts import map_texts
from collocate.operators.joins import checked_broadcast

# Documents whose list of later attempts is sent to all tasks; more are joined by a shuffle.
BROADCAST_DOCS = 100_000

# Titles before names, by the gender that they tell.
TITLES = {
    "m": "Mr Herr Monsieur Sir Señor Sr Don Signor господин г-н Κύριος מר",
    "f": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Señorita Doña Signora госпожа г-жа Κυρία גברת",
    "x": "Dr Prof Mx",
}
# What people say before their own name.
INTRODUCTIONS = ("my name is", "My name is", "Mein Name ist", "mein Name ist", "Je m'appelle", "je m'appelle", "Me llamo", "me llamo",
                 "Mi chiamo", "mi chiamo", "Меня зовут", "меня зовут")
_GENDER = dict.fromkeys(INTRODUCTIONS, "x") | {title: gender for gender, titles in TITLES.items() for title in titles.split()}

# Syllables of surrogate names, and the endings of given names, by script.
SYLLABLES = {
    "LATIN": "ba be da de fa ga ka ke la le li ma me mi na ne no ra re ri ro sa se ta te to va ve vi".split(),
    "CYRILLIC": "ба бе да де га ка ла ле ли ма ме ми на не но ра ре ри ро са се та те то ва ве ви".split(),
    "GREEK": "βα βε δα δε γα κα λα λε λι μα με μι να νε νο ρα ρε ρι ρο σα σε τα τε το".split(),
    "HEBREW": "בא בי דא די גל כר לא לי מא מי נא ני נו רא רי רו שא שי תא תו".split(),
}
ENDINGS = {
    "LATIN": {"m": "n", "f": "na", "x": "l"},
    "CYRILLIC": {"m": "н", "f": "на", "x": "л"},
    "GREEK": {"m": "ς", "f": "να", "x": "λ"},
    "HEBREW": {"m": "ן", "f": "ית", "x": "ל"},
}

# Endings of family names that tell the gender: a man's and a woman's.
FAMILY_ENDINGS = (("ов", "ова"), ("ев", "ева"), ("ёв", "ёва"), ("ин", "ина"), ("ский", "ская"), ("ov", "ova"), ("ev", "eva"), ("ský", "ská"))

_NAME = r"[^\W\d_]+(?:['’-][^\W\d_]+)*"
_TITLED = re.compile(rf"(?<!\w)({'|'.join(sorted(map(re.escape, _GENDER), key=len, reverse=True))})\.? ({_NAME})(?: ({_NAME}))?(?!\w)")

BLANK = "\0"
_DIGITS = re.compile(r"\d[\d ().-]{0,3}\d")
_SECRET = re.compile(r"\b(?:AKIA|ASIA)(?P<id>[0-9A-Z]{16})\b|"
                     r"(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s*[=:]\s*[\"']?(?P<value>[\w+/.~-]{6,}=*)")
_EMAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
_IP = re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)")
_CARD = re.compile(r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])")
_SSN = re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")
_PHONE = re.compile(r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]\d{2,4}){1,4}(?![\w-])")

_PRIVATE = ipaddress.ip_network("10.0.0.0/8")
_DOCUMENTATION = ipaddress.ip_network("2001:db8::/32")  # for examples only
_UNUSED = ipaddress.ip_network("240.0.0.0/4")  # addresses that no host has

Span = tuple[int, int, str, str]


def _is_phone(text: str) -> bool:
    digits = sum(map(str.isdigit, text))
    return 7 <= digits <= 15 and (text[0] in "+(" or digits >= 9)


def _names(text: str) -> Iterator[Span]:
    """Names after a title or an introduction, and the same words wherever else they stand in the text."""
    kinds: dict[str, str] = {}
    for m in _TITLED.finditer(text):
        gender, first, second = _GENDER[m[1]], m[2], m[3]
        cased = [w for w in (first, second) if w and (w[0].isupper() or not w[0].islower())]
        if not cased or cased[0] != first:
            continue
        if len(cased) == 2:
            kinds.setdefault(first, f"given-{gender}")
        kinds.setdefault(cased[-1], "family")
    if kinds:
        for m in re.finditer(_NAME, text):
            if m[0] in kinds:
                yield *m.span(), kinds[m[0]], m[0]


def find_personal(text: str | None) -> list[Span]:
    """Start, end, kind and value of each entity, in order and without overlaps."""
    text = text or ""
    found: list[Span] = []
    rest = text  # with what is found already blanked out, so that neighbours don't run together

    def take(spans: Iterable[Span]) -> None:
        nonlocal rest
        for start, end, kind, value in list(spans):
            found.append((start, end, kind, value))
            rest = f"{rest[:start]}{BLANK * (end - start)}{rest[end:]}"

    def all_of(kind: str, pattern: re.Pattern, fits: Callable[[str], bool] = bool) -> Iterator[Span]:
        return ((*m.span(), kind, m[0]) for m in pattern.finditer(rest) if fits(m[0]))

    if any(mark in text for mark in ("AKIA", "ASIA", "=", ":")):
        take((*m.span(m.lastgroup), "secret", m[m.lastgroup]) for m in _SECRET.finditer(text))
    if "@" in text:
        take(all_of("email", _EMAIL))
    if _DIGITS.search(text):
        take(all_of("ip", _IP))
        take(all_of("ssn", _SSN))
        take(all_of("card", _CARD))
        take(all_of("phone", _PHONE, _is_phone))
    if any(title in text for title in _GENDER):
        take(_names(rest))
    return sorted(found)


class _Stream:
    """Numbers derived from the key and the original; the same for the same input."""

    def __init__(self, key: bytes, *parts: str) -> None:
        self.key, self.seed, self.block, self.state = key, "\0".join(parts).encode(), 0, 0
        self.left = 0

    def below(self, n: int) -> int:
        if self.left < 1 << 32:
            digest = hmac.digest(self.key, self.seed + self.block.to_bytes(8, "big"), hashlib.sha256)
            self.state, self.left, self.block = int.from_bytes(digest, "big"), 1 << 256, self.block + 1
        self.state, out = divmod(self.state, n)
        self.left //= n
        return out


def _same_classes(text: str, numbers: _Stream) -> str:
    """Another text of the same form: digits for digits, letters for letters of the same case."""
    hexadecimal = re.fullmatch(r"(?=.*[a-f])[0-9a-f]{8,}", text)
    classes = ["0123456789abcdef"] if hexadecimal else ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    out = []
    for c in text:
        group = next((g for g in classes if c in g), "abcdefghijklmnopqrstuvwxyz" if c.isalpha() else "")
        out.append(group[numbers.below(len(group))] if group else c)
    return "".join(out)


def _luhn(digits: str) -> int:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def _card(text: str, numbers: _Stream) -> str:
    """Another number in the same layout; its check sum is right only if the original's was."""
    digits = re.sub(r"\D", "", text)
    while True:
        new = digits[0] + _same_classes(digits[1:], numbers)
        if _luhn(digits) == 0:
            new = new[:-1] + str((int(new[-1]) - _luhn(new)) % 10)
        if (_luhn(new) == 0) == (_luhn(digits) == 0):
            each = iter(new)
            return re.sub(r"\d", lambda _: next(each), text)


def _name(text: str, kind: str, numbers: _Stream, attempt: int) -> str:
    script = unicodedata.name(text[0], "LATIN").split()[0]
    script = script if script in SYLLABLES else "LATIN"
    syllables = SYLLABLES[script]
    new = "".join(syllables[numbers.below(len(syllables))] for _ in range(3 + attempt // 4))
    if kind != "family":
        new += ENDINGS[script][kind[-1]]
    return new.upper() if text.isupper() and len(text) > 1 else new.capitalize()


def _family_name(key: bytes, value: str, attempt: int) -> str:
    """Another family name; those of a man and a woman of one family differ only in their endings."""
    for endings in FAMILY_ENDINGS:
        for ending in endings:
            stem = value[:-len(ending)]
            if stem and value.lower().endswith(ending):
                new = _name(value, "family", _Stream(key, "family", stem, endings[0], str(attempt)), attempt)
                return new + (ending.upper() if value.isupper() else ending)
    return _name(value, "family", _Stream(key, "family", value, str(attempt)), attempt)


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of a value; each attempt gives another one.

    From the eighth attempt on, values of a form that has few others grow longer; an address then
    comes from a far larger range.
    """
    numbers = _Stream(key, kind, value, str(attempt))
    if kind == "email":
        local, _, domain = value.partition("@")
        host = _same_classes(domain.rpartition(".")[0].replace(".", "-"), _Stream(key, "domain", domain.lower()))
        return f"{_same_classes(local, numbers)}{numbers.below(10 ** attempt) if attempt else ''}@{host}.example"
    if kind == "ip" and attempt >= 16:
        return str(_DOCUMENTATION[numbers.below(_DOCUMENTATION.num_addresses)])
    if kind == "ip":
        net = _PRIVATE if ipaddress.ip_address(value).is_private and attempt < 8 else _UNUSED
        return str(net[numbers.below(net.num_addresses)])
    if kind == "card":
        return _card(value, numbers)
    if kind == "family":
        return _family_name(key, value, attempt)
    value += "0" * (attempt // 8) if not kind.startswith("given") else ""
    if kind == "phone" and value[0] == "+":
        country = re.match(r"\+\d{1,3}", value)[0]
        return country + _same_classes(value[len(country):], numbers)
    if kind.startswith("given"):
        return _name(value, kind, numbers, attempt)
    return _same_classes(value, numbers)


def _derived(entities: DataFrame, key: bytes) -> DataFrame:
    """Adds ``surrogate`` to rows of ``kind``, ``value`` and ``attempt``."""
    derive = F.udf(lambda kind, value, attempt: surrogate(key, kind, value, attempt), "string", useArrow=True)
    return entities.withColumn("surrogate", derive("kind", "value", "attempt"))


def settle_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """Rows of distinct ``kind`` and ``value`` whose first surrogate was taken, with their ``attempt``.

    A surrogate is taken if it equals a value found in the documents or the surrogate of a smaller
    value. Each round derives new ones for the losers and checks them against all others. Later
    attempts have ever more values to choose from, so the rounds end.
    """
    current = _derived(entities.withColumn("attempt", F.lit(0)), key).checkpoint()
    originals = entities.select(F.col("value").alias("surrogate")).distinct()
    for attempt in count(1):
        # Settled rows go first, so that a surrogate once given is kept.
        holder = current.groupBy("surrogate").agg(F.min(F.struct("attempt", "kind", "value")).alias("holder"), F.count("*").alias("rows"))
        shared = (current.join(holder.where("rows > 1"), "surrogate")
                  .where(F.struct("attempt", "kind", "value") != F.col("holder")).select("kind", "value"))
        losers = shared.unionAll(current.join(originals, "surrogate", "left_semi").select("kind", "value")).distinct().checkpoint()
        if losers.isEmpty():
            return current.where("attempt > 0").select("kind", "value", "attempt")
        again = _derived(losers.withColumn("attempt", F.lit(attempt)), key)
        current = current.join(losers, ["kind", "value"], "left_anti").unionByName(again).checkpoint()


def _with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Rows as ``document``, their new ``text``, and ``replaced``: how many entities of each kind."""
    secret = key.encode()

    def find():
        return lambda text: ([s[2:] for s in find_personal(text)],)

    def replace():
        def one(row: dict) -> tuple[str | None, list[tuple[str, int]]]:
            text, parts, upto, kinds = row["text"], [], 0, Counter()
            attempts = {(a["kind"], a["value"]): a["attempt"] for a in row["attempts"] or ()}
            for start, end, kind, value in find_personal(text):
                parts += [text[upto:start], surrogate(secret, kind, value, attempts.get((kind, value), 0))]
                upto = end
                kinds[kind] += 1
            return "".join([*parts, text[upto:]]) if parts else text, list(kinds.items())

        return one

    found = (map_texts(docs, find, "entities array<struct<kind:string,value:string>>").where(F.size("entities") > 0)
             .select("doc_id", F.explode(F.array_distinct("entities")).alias("e")).select("doc_id", "e.*").checkpoint())
    later = settle_collisions(found.select("kind", "value").distinct(), secret)
    # Only documents with a surrogate of a later attempt; mostly there are few or none.
    attempts = (found.join(later, ["kind", "value"]).groupBy("doc_id")
                .agg(F.collect_set(F.struct("kind", "value", "attempt")).alias("attempts")).checkpoint())
    rows = docs.select(F.struct("*").alias("document"))
    if attempts.isEmpty():
        rows = rows.withColumn("attempts", F.lit(None).cast(attempts.schema["attempts"].dataType))
    else:
        attempts, _ = checked_broadcast(attempts, BROADCAST_DOCS)
        rows = rows.join(attempts, F.col("document.doc_id").eqNullSafe(F.col("doc_id")), "left")
    rows = rows.select("document", F.struct("document.text", "attempts").alias("row"))
    return map_texts(rows, replace, "text string, replaced map<string,int>", text="row", keep=("document",))


def replace_personal(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, the ``text`` with surrogates, and ``replaced``: how many entities of each kind.

    Entities are e-mail and IP addresses, card, social-security and telephone numbers, secrets
    (access keys, passwords, tokens), and names after a title or an introduction with their other
    mentions in the text. Everything else stays as it is; null and empty texts do, and repeated rows. ``key`` is
    a secret: the same key gives the same surrogates, another key others. Surrogates are distinct
    over the whole table given.
    """
    return _with_surrogates(docs.select("doc_id", "text"), key).select("document.doc_id", "text", "replaced")


def anonymise(docs: DataFrame, key: str) -> DataFrame:
    """All documents with the columns that they have, and surrogates in ``text``."""
    return _with_surrogates(docs, key).select(F.col("document").withField("text", F.col("text")).alias("document")).select("document.*")
