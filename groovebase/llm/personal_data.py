"""Personal data in whole texts: strict patterns, plus boosted trees over looser candidates.

Strict patterns find well-formed addresses, card numbers and phone numbers.
Looser generators then propose overlapping spans of the same kinds (numbers
without a country code, card numbers with unusual separators, addresses spelled
out or defanged). One boosted tree model per kind reads the format and the words
before each candidate, and a calibrated threshold decides. Added spans never
touch a strict one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovebase.llm.boosting import Trees, fit_trees
from groovebase.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]
"""Index into ``KINDS``, start and end in code points."""

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Every number pattern matches inside one run of these characters, so only such runs are searched.
_NUMBERS = re.compile(r"[0-9+(][0-9 ().+-]*")
# A match starts at the first digit of a run: a later start inside it would fail in the same way.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(c), 10)) for c in even)) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Well-formed personal data, leftmost first and without overlaps within a kind; time is linear in the text."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for run in _NUMBERS.finditer(text):
        a, b = run.span()
        if b - a < 7:
            continue
        for m in _IP.finditer(text, a, b):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups()):
                found.append((1, *m.span()))
        for m in _CARD.finditer(text, a, b):
            if 13 <= m.end() - m.start() <= 37 and 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
                found.append((2, *m.span()))
        for m in _PHONE.finditer(text, a, b):
            if 9 <= len(_digits(m[0])) <= 15:
                found.append((3, *m.span()))
    return sorted(found)


# Looser candidates, by kind. Each proposes every match, also where another kind proposes the same characters.
_DOT = r"(?: ?\. ?| ?[\[({<](?:\.|dot)[\])}>] ?| dot )"
_AT = r"(?: ?[\[({<](?:at|@)[\])}>] ?| ?[@＠] ?| at (?=[a-z0-9-]{1,63} ?(?:dot|[\[({<])))"
_LOOSE_EMAIL = re.compile(
    rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}{_AT}[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{1,5}}", re.I
)
_LOOSE_IP = re.compile(
    rf"(?<![0-9.])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])"
    r"|(?<![\w:])(?:(?:[0-9a-f]{1,4}:){7}|(?:[0-9a-f]{1,4}:){1,6}(?::[0-9a-f]{1,4}){0,5}:)[0-9a-f]{1,4}(?![\w:])", re.I,
)
# Parts that every match of the two patterns above has; most texts have neither and are not searched further.
_EMAIL_PART = re.compile(_AT, re.I)
_IP_PART = re.compile(rf"[0-9]{_DOT}[0-9]|:[0-9a-f]{{0,4}}:", re.I)
_LOOSE_NUMBERS = re.compile(r"[0-9+(][0-9 ()+./_-]{6,}")
_LOOSE_CARD = re.compile(
    r"(?<![0-9])[0-9]{4}(?:(?:[ ._/-]{1,3}[0-9]{4}){2}[ ._/-]{1,3}[0-9]{1,7}|[ ._/-]{1,3}[0-9]{6}[ ._/-]{1,3}[0-9]{5})(?![0-9])"
)
_LOOSE_PHONE = re.compile(
    r"(?<![\w-])(?:\+?(?:\([0-9]{2,5}\)|[0-9]{1,5})(?:[ ./-]{1,3}(?:\([0-9]{2,5}\)|[0-9]{2,8})){1,5}|[0-9]{9,12})(?![0-9])"
)


def loose_candidates(text: str) -> Iterator[Span]:
    if _EMAIL_PART.search(text):
        yield from ((0, *m.span()) for m in _LOOSE_EMAIL.finditer(text))
    if _IP_PART.search(text):
        yield from ((1, *m.span()) for m in _LOOSE_IP.finditer(text))
    for run in _LOOSE_NUMBERS.finditer(text):
        yield from ((2, *m.span()) for m in _LOOSE_CARD.finditer(text, *run.span()))
        yield from ((3, *m.span()) for m in _LOOSE_PHONE.finditer(text, *run.span()))


# Common last parts of a domain name.
_ENDINGS = {"com", "org", "net", "edu", "gov", "info", "biz", "io", "eu", "uk", "de", "fr", "es", "it", "nl", "ch", "at", "us", "ca", "mx", "br"}
_CUES = (
    re.compile(r"phone|call|reach|tel\b|mobile|fax|whatsapp|ring|dial|tél|llam|anruf", re.I),
    re.compile(r"card|visa|credit|pay|debit|karte|carte|tarjeta", re.I),
    re.compile(r"mail|contact|write|reach|address|host|server|\bip\b|login", re.I),
    re.compile(r"order|invoice|isbn|version|page|total|item|part|date|since|score|ref|\bid\b|\bno\b|price|[$€£#]", re.I),
)
# Shapes that dates, times and grouped amounts share whatever their digits are.
_DATE = re.compile(r"(?<![0-9])(?:[0-9]{1,2}[ ./-]{1,2}[0-9]{1,2}[ ./-]{1,2}(?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2})(?![0-9])")
_AMOUNT = re.compile(r"[0-9]{1,3}(?:([ .])[0-9]{3})(?:\1[0-9]{3})*(?:[.][0-9]{1,2})?")


def candidate_features(text: str, span: Span) -> list[float]:
    """Format of the candidate and what the 40 characters before it mention."""
    _, start, end = span
    body, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 2]
    digits = _digits(body)
    groups = re.findall(r"[0-9]+", body) or [""]
    return [
        len(digits), len(groups), len(groups[0]), len(groups[-1]), max(map(len, groups)), min(map(len, groups)),
        body.count(" "), body.count("-"), body.count("."), body.count("("), body.count("["), body.count("@"),
        float(digits[:1] == "0"), float(bool(digits) and passes_luhn(digits)), float(groups[0][:2] in ("19", "20") and len(groups[0]) == 4),
        float(before[-1:].isalnum()), float(after[:1].isalnum() or after[:1] in "%/"),
        body.count("/"), body.count(":"), float(body[:1] == "+"), float(body[:2] == "00"),
        float(re.split("[^a-z]+", body.lower())[-1] in _ENDINGS),
        float(":" not in body and any(int(group[:4] or 0) > 255 for group in groups)),
        float(max(map(len, re.findall("[0-9a-f]+", body.lower())), default=0)),
        float(sum(len(group) == 4 and group[:2] in ("19", "20") for group in groups) > 1),
        float(bool(_DATE.search(body))), float(bool(_AMOUNT.fullmatch(body))), float(before[-1:] == ":" or after[:1] == ":"),
        *(float(bool(cue.search(before))) for cue in _CUES),
    ]


# Formats to train on: # is a random digit, % a hex digit, ~ a random name; = and ! are last digits that make the Luhn
# sum right and wrong. The second table holds look-alikes that are not personal. A format in both depends on the words before it.
_PERSONAL = (
    ("~(at)~.com", "~ [at] ~ [dot] org", "~.~ [at] ~.co.uk", "~ @ ~.com", "~(at)~(dot)de", "~ at ~ dot com", "~.~ at ~ dot ~ dot org",
     "~{at}~.net", "~@~ [dot] com", "~＠~.com", "~##@~(dot)fr", "~ at ~ [dot] es"),
    ("##[.]##[.]#[.]##", "1#[.]#[.]#[.]#", "1##[.]##[.]##[.]#", "##[dot]##[dot]#[dot]#", "1##.1##.#[.]##", "1## . 1## . # . ##", "1##(.)##(.)1##(.)##",
     "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%", "%%%%:%%%::%%%%:%%%%", "%%%%:%%%%::%", "1## dot 1## dot # dot ##"),
    ("####.####.####.###=", "####  ####  ####  ###=", "#### . #### . #### . ###=", "####/####/####/###=", "####_####_####_###=",
     "####.######.####=", "#### - #### - #### - ###="),
    ("(###) ###-####", "###-###-####", "###.###.####", "0## #### ####", "0### #######", "0# ## ## ## ##", "### ### ####",
     "1-###-###-####", "0049 ## ######", "00 44 ## #### ####", "0##/######", "+##/##/######", "+## ## / ######",
     "##########", "0##########", "### ### ###", "###-####"),
)
_ORDINARY = (
    ("~ @ ~. Then", "# @ ~. Next", "~ @ #.##", "~ @ ##.## each", "~ at ~ dot ~", "~ @ ~ . ~"),
    ("#[.]#[.]#[.]#", "1[.]0[.]0[.]#", "# . # . # . #", "#. #. #. #", "##. ##. ##. ##", "3##. 4##. 5##. 6##", "3##.1##.#.##", "#.#.#.9##", "##[.]7##[.]##[.]#", "9## . 1## . # . ##", "##:##::#", "#::#", "#:#::##", "2[.]#[.]1[.]#", "#[.]#[.]#[.]0", "# dot # dot # dot #",
     "#.#.#.4##", "##.5##.3##.1##", "#.##.#.26#", "#:##::##", "##::##"),
    ("20##-####-####-####", "####-####-####-!", "0000 #### 0000 ####", "####.####.####.###!", "####/####/####/###!", "20## 20## 20## 20##",
     "19## 19## 20## 20##", "####_####_####_###!", "####  ####  ####  ###!", "20##/20##/20##/20##"),
    ("20##-##-##", "##.##.20##", "##-##-19##", "## ## ##", "###-#-####-####-#", "19##-20##", "##.###.###", "### ###",
     "#### #### ####", "20##.##", "#.##.####", "####-##", "##/##/20##", "20##/##/##", "20## 20## 20##", "# ### ###", "#.###.###",
     "20######-####", "###-###", "# ### ### ###", "## ### ### ###", "##/##/20## ##", "## ##.##.20##", "##.##.19## ##", "##.##.20##-##.##.20##", "20##-##-## ##", "#.#.20## ##", "##/##/19##", "##-##-20## ## ##",
     "##.###.###.##",
     "##########", "#########", "0##########", "### ### ###", "###-####", "####/##", "978-#-##-######-#"),
)
_PERSONAL_LEADS = (
    ("contact ", "write to ", "mail ", "reach me: "), ("server ", "host ", "login from ", "ip "),
    ("pay by card ", "visa ", "credit card: ", "debit "), ("call me at ", "phone: ", "tel ", "mobile ", "reach me: "),
)
_ORDINARY_LEADS = ("order ", "version ", "on date ", "isbn ", "total ", "pages ", "item no ", "since ", "score ")
_NEUTRAL_LEADS = ("", "and then ", "so the ", "| ")


@dataclass(frozen=True)
class Detector:
    trees: tuple[Trees, ...]
    thresholds: tuple[float, ...]


def _generated(kind: int, examples: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, class and format number of ``examples`` made-up spans of either class."""

    def filled(form: str) -> str:
        name = "".join(rng.choice(list("abdeilmnorstu"), rng.integers(3, 9)))
        text = ""
        for c in form:
            if c in "=!":
                right = next(k for k in range(10) if passes_luhn(_digits(text) + str(k)))
                text += str((right + (c == "!") * int(rng.integers(1, 10))) % 10)
            else:
                text += str(rng.integers(0, 10)) if c == "#" else f"{rng.integers(0, 16):x}" if c == "%" else name if c == "~" else c
        return text

    forms = sorted({*_PERSONAL[kind], *_ORDINARY[kind]})
    rows, target, source = [], [], []
    for label, own in ((1, _PERSONAL[kind]), (0, _ORDINARY[kind])):
        for number in range(examples):
            form = str(rng.choice(own))
            leads = (_NEUTRAL_LEADS, _PERSONAL_LEADS[kind] if label else _ORDINARY_LEADS)[number % 2]
            if not label and number % 4 == 0 and form not in _PERSONAL[kind]:
                leads = _PERSONAL_LEADS[kind]  # a date stays a date after "call"
            lead, body = str(rng.choice(leads)), filled(form)
            rows.append(candidate_features(f"{lead}{body} so", (kind, len(lead), len(lead) + len(body))))
            target.append(float(label))
            source.append(forms.index(form))
    return np.array(rows), np.array(target), np.array(source)


def held_out_scores(kind: int, examples: int = 1500, folds: int = 5, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Class and score of made-up spans, each judged by trees that never saw its format."""
    matrix, target, source = _generated(kind, examples, np.random.default_rng([seed, kind]))
    score = np.zeros(len(target))
    for fold in range(folds):
        held = source % folds == fold
        score[held] = fit_trees(matrix[~held], target[~held], rounds=30).score(matrix[held])
    return target, score


def fit_detector(examples: int = 1500, most_false: float = 0.03, seed: int = 7) -> Detector:
    """Train one model per kind on ``examples`` generated spans of either class.

    A kind's threshold is the score that at most ``most_false`` of the ordinary
    look-alikes exceed under trees that never saw their format, and 0.5 at least.
    """
    trees, thresholds = [], []
    for kind in range(len(KINDS)):
        matrix, target, _ = _generated(kind, examples, np.random.default_rng([seed, kind]))
        trees.append(fit_trees(matrix, target, rounds=30))
        known, score = held_out_scores(kind, examples, seed=seed)
        thresholds.append(max(0.5, float(np.quantile(score[known == 0], 1 - most_false))))
    return Detector(tuple(trees), tuple(thresholds))


def _add_candidates(texts: list[str], strict: list[list[Span]], detector: Detector) -> list[list[Span]]:
    """Strict spans of every text plus the accepted candidates, best score first, that touch no span taken before."""
    found = [(i, span) for i, text in enumerate(texts) for span in loose_candidates(text)]
    if not found:
        return strict
    matrix = np.array([candidate_features(texts[i], span) for i, span in found])
    kinds = np.array([span[0] for _, span in found])
    ranked = []
    for kind in np.unique(kinds):
        own = np.flatnonzero(kinds == kind)
        score = detector.trees[kind].score(matrix[own])
        ranked += [(found[k][0], -s, found[k][1]) for k, s in zip(own, score, strict=True) if s > detector.thresholds[kind]]
    out = [list(spans) for spans in strict]
    taken: dict[int, set[int]] = {}
    for i, _, span in sorted(ranked):
        if i not in taken:
            taken[i] = {at for _, a, b in strict[i] for at in range(a, b)}
        own = range(span[1], span[2])
        if taken[i].isdisjoint(own):
            taken[i].update(own)
            out[i].append(span)
    return [sorted(spans) for spans in out]


def personal_data_spans(docs: DataFrame, detector: Detector) -> DataFrame:
    """Per document: ``doc_id``, ``strict`` and ``spans``, arrays of ``(kind, start, end)`` by kind, then start.

    Offsets count code points; ends are exclusive. A null or empty text has no
    spans. Repeated rows give equal results.
    """
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def rows(spans: list[list[Span]]) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in each] for each in spans], type=span_type)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [text or "" for text in part.column(1).to_pylist()]
                strict = [strict_spans(text) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), rows(strict), rows(_add_candidates(texts, strict, detector))], names=["doc_id", "strict", "spans"]
                )

    kind = "array<struct<kind: string, start: long, end: long>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, f"doc_id long, strict {kind}, spans {kind}")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest of the strict spans and the list of all spans, for every document."""
    found = personal_data_spans(spark.read.parquet(f"{data_dir}/documents.parquet"), fit_detector())

    def joined(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(joined("strict"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
