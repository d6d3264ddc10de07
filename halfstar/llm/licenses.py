"""License notices in texts, found by ordered signature rules.

A text is first searched for a few keywords; only texts that hold one are cut into words and
tried against the rules whose own keyword they hold. Every rule is a pattern over words, so
line breaks and punctuation between them do not matter. Where detections overlap, one that
lies within another of the same or a better tier is dropped. All of it is built from column
functions; no text leaves Spark's own engine and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of words: ASCII letters and digits and everything beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"

#: Phrases reported at every place where their words stand in a row, with their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Licenses: label, keyword (every match holds it), name in words (a pattern), versions that are told apart.
LICENSES = (
    ("apache", "apache", "apache(?: software)?", ("1 0", "1 1", "2 0")),
    ("mit", "licen", "(?:mit|expat)", ()),
    ("bsd", "bsd", "(?:new |modified |simplified |revised )?bsd", ("2 clause", "3 clause", "4 clause", "0 clause")),
    ("gpl", "general public", "(?:gnu )?general public", ("1", "2", "3", "1 0", "2 0", "3 0")),
    ("lgpl", "general public", "(?:gnu )?(?:lesser|library) general public", ("2", "2 0", "2 1", "3", "3 0")),
    ("agpl", "affero", "(?:gnu )?affero(?: general public)?", ("1", "3", "3 0")),
    ("gfdl", "free documentation", "(?:gnu )?free documentation", ("1 1", "1 2", "1 3")),
    ("mpl", "mozilla", "mozilla public", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", "eclipse public", ("1 0", "2 0")),
    ("edl", "eclipse", "eclipse distribution", ("1 0",)),
    ("cddl", "common development", "common development and distribution", ("1 0", "1 1")),
    ("cpl", "common public", "common public(?: attribution)?", ("1 0",)),
    ("eupl", "european union", "european union public", ("1 0", "1 1", "1 2")),
    ("cecill", "cecill", "cecill(?: b| c)?", ("1 0", "1 1", "2 0", "2 1")),
    ("artistic", "artistic", "(?:perl )?artistic", ("1 0", "2 0")),
    ("boost", "boost", "boost software", ("1 0",)),
    ("isc", "isc", "isc", ()),
    ("zlib", "zlib", "zlib(?: libpng)?", ()),
    ("openssl", "openssl", "openssl", ()),
    ("php", "php", "php", ("3 0", "3 01")),
    ("python", "python", "python(?: software foundation)?", ("2", "2 0")),
    ("ruby", "ruby", "ruby", ()),
    ("unlicense", "unlicense", "unlicense", ()),
    ("wtfpl", "wtfpl", "wtfpl(?: public)?", ("1", "2")),
    ("ofl", "open font", "(?:sil )?open font", ("1 0", "1 1")),
    ("odbl", "database", "open (?:data commons open )?database", ("1 0",)),
    ("odc-by", "open data commons", "open data commons attribution", ("1 0",)),
    ("pddl", "public domain dedication", "public domain dedication and", ("1 0",)),
    ("postgresql", "postgresql", "postgresql", ()),
    ("ms-pl", "microsoft", "microsoft (?:public|reciprocal)", ()),
    ("afl", "academic free", "academic free", ("2 0", "2 1", "3 0")),
    ("osl", "open software", "open software", ("2 0", "2 1", "3 0")),
    ("upl", "universal permissive", "universal permissive", ("1 0",)),
    ("busl", "business source", "business source", ("1 1",)),
    ("sspl", "server side", "server side public", ("1",)),
    ("elastic", "elastic", "elastic", ("2 0",)),
    ("llama", "llama", "llama(?: [0-9])* community", ()),
    ("openrail", "rail", "(?:creativeml )?open ?rail(?: m)?", ()),
)
#: Creative Commons terms: label, words of the short form, words of the long form.
COMMONS = (
    ("cc-by", "by", "attribution"),
    ("cc-by-sa", "by sa", "attribution share ?alike"),
    ("cc-by-nd", "by nd", "attribution no ?deriv(?:ative)?s?"),
    ("cc-by-nc", "by nc", "attribution non ?commercial"),
    ("cc-by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?"),
)
COMMONS_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
#: Notices without a named license: label, keyword (every match holds it), pattern.
NOTICES = (
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("public-domain", "public domain", "(?:released |dedicated |placed )?(?:in|into|to) the public domain"),
    ("reserved", "rights reserved", "(?:all|some|no) rights reserved"),
    ("copyright", "copyright", "copyright(?: c)?(?: (?:19|20)[0-9]{2})+"),
    ("proprietary", "confidential", "(?:proprietary and confidential|confidential and proprietary)"),
    ("no-redistribution", "not be", "(?:may|must) not be (?:copied|reproduced|redistributed)(?: or redistributed)?"),
    ("noai", "training", "(?:may|must) not be used (?:for|in) (?:the )?training"),
)
GRANT = "(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?"

#: Tiers, best first, with the confidence of a detection.
CONFIDENCE = (0.99, 0.9, 0.7, 0.5)


def rules() -> list[tuple[str, str, str, int]]:
    """All signature rules in order: label, keyword, pattern over words, tier."""
    found = []
    for label, keyword, name, versions in LICENSES:
        of_name = f"{name}(?: public)? licen[cs]e"
        for version in versions:
            told = label + "-" + version.replace(" ", "." if version[-1].isdigit() else "-")
            found.append((told, keyword, f"{GRANT}{of_name}(?: version| v)? v?{version}", 0))
            found.append((told, keyword, f"{of_name}(?: version| v)? v?{version}", 1))
            found.append((told, keyword, f"{version} {of_name}", 1))
        found.append((label, keyword, GRANT + of_name, 1))
        found.append((label, keyword, of_name, 2))
        found.append((label, "spdx", f"spdx license identifier {label.replace('-', ' ')}(?: [0-9]+)*(?: only| or later)?", 0))
    for label, short, long in COMMONS:
        for version in COMMONS_VERSIONS:
            told = f"{label}-{version.replace(' ', '.')}"
            found.append((told, "cc", f"cc {short} {version}", 0))
            found.append((told, "creative commons", f"creative commons {long} {version}", 0))
        found.append((label, "cc", f"cc {short}", 1))
        found.append((label, "creative commons", f"creative commons {long}", 1))
    found += [(label, keyword, pattern, 2) for label, keyword, pattern in NOTICES]
    return [(label, keyword, rf"(?<= )(?:{pattern})(?= )", tier) for label, keyword, pattern, tier in found]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _pass(items: Column, state: Column, kinds: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """One pass over ``items`` in which ``step(state, item)`` gives the next state and a list to keep; all kept items.

    Adding to a list copies it. So as many items as the root of their number make a list of
    their own, and only these lists are put into a longer one.
    """

    def cut(own: Column) -> Column:
        some = F.ceil(F.sqrt(F.size(own))).cast("int") + 1
        return F.transform(F.sequence(F.lit(0), F.size(own), some), lambda i: F.slice(own, i + 1, some))

    # As a variable of a function, the list is worked out once, not for every part.
    parts = F.get(F.transform(F.array(items), cut), F.lit(0))

    def add(done: Column, item: Column) -> Column:
        after, new = step(done["state"], item)
        return F.struct(after.alias("state"), F.concat(done["kept"], new).alias("kept"))

    def part(done: Column, own: Column) -> Column:
        inner = F.aggregate(own, F.struct(done["state"].alias("state"), F.array().cast(f"array<{kinds}>").alias("kept")), add)
        joined = F.transform(F.array(inner), lambda one: F.struct(one["state"].alias("state"), F.concat(done["kept"], F.array(one["kept"])).alias("kept")))
        return F.get(joined, F.lit(0))

    start = F.struct(state.alias("state"), F.array().cast(f"array<array<{kinds}>>").alias("kept"))
    return F.aggregate(parts, start, part, lambda done: F.flatten(done["kept"]))


def _places(words: Column, pattern: Column) -> Column:
    """(first word, end word) of every match of a pattern in ``" word word ... "``."""
    between, found = F.split(words, pattern, -1), F.regexp_extract_all(words, pattern, F.lit(0))

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        first = at + _spaces(pair["between"])
        end = first + _spaces(pair["found"]) + 1
        return end - 1, F.array(F.struct(first.alias("first"), end.alias("end")))

    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("between"), found.alias("found"))
    return _pass(pairs, F.lit(-1).cast("long"), "struct<first:bigint,end:bigint>", step)


def _uncovered(spans: Column) -> Column:
    """Spans that do not lie within another one of the same or a better tier, in one pass.

    Sorted by first word and then longest first, a span lies within an earlier one if that
    one's end is not before its own.
    """
    ordered = F.array_sort(
        F.transform(
            spans,
            lambda s: F.struct(
                s["first"].alias("first"), (-s["end"]).alias("minus_end"), s["tier"].alias("tier"), s["label"].alias("label")
            ),
        )
    )
    kinds = "struct<first:bigint,end:bigint,tier:int,label:string>"
    tiers = range(len(CONFIDENCE))
    start = F.struct(*(F.lit(-1).cast("long").alias(f"end{t}") for t in tiers))

    def step(done: Column, s: Column) -> tuple[Column, Column]:
        end = -s["minus_end"]
        reach = F.greatest(*(F.when(s["tier"] >= t, done[f"end{t}"]).otherwise(F.lit(-1)) for t in tiers))
        span = F.struct(s["first"].alias("first"), end.alias("end"), s["tier"].alias("tier"), s["label"].alias("label"))
        after = F.struct(*(F.when(s["tier"] == t, F.greatest(done[f"end{t}"], end)).otherwise(done[f"end{t}"]).alias(f"end{t}") for t in tiers))
        return after, F.when(end > reach, F.array(span)).otherwise(F.array().cast(f"array<{kinds}>"))

    return _pass(ordered, start, kinds, step)


def find_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases`` and ``notices`` of every row, from whole texts.

    ``phrases``: (first, end, label) at every place of one of PHRASES. ``notices``: the rules'
    detections (first, end, tier, label) that no better one covers. Words count from 0 and
    ``end`` is the word after the last. A null text has no words; rows are kept as they are.
    """
    table = rules()
    keywords = sorted({keyword for _, keyword, _, _ in table})
    told = F.array(
        *(
            F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"), F.lit(tier).alias("tier"))
            for label, keyword, pattern, tier in table
        )
    )
    phrases = F.array(
        *(F.struct(F.lit(label).alias("label"), F.lit(f"(?<= ){phrase}(?= )").alias("pattern")) for phrase, label in PHRASES)
    )
    # Each rule's and each phrase's text holds one of these.
    hint = r"(?i)licen[cs]|rights|copyright|creative|spdx|public|cc0|(?<!W)cc(?!W)|confidential|not".replace("W", WORD)
    hint = hint.removesuffix("|not") + r"|not[\W_]+be"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(WORD + "+"), F.lit(0))
    read = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.regexp_count(text, F.lit(WORD + "+")).cast("long").alias("n_words"),
        F.when(text.rlike(hint), F.concat(F.lit(" "), F.array_join(cut, " "), F.lit(" "))).alias("words"),
    )
    words = F.col("words")
    present = F.filter(F.array(*map(F.lit, keywords)), lambda k: F.contains(words, k))
    tried = F.filter(told, lambda r: F.array_contains(F.col("present"), r["keyword"]))
    spans = F.flatten(
        F.transform(
            tried,
            lambda r: F.transform(
                _places(words, r["pattern"]),
                lambda s: F.struct(s["first"].alias("first"), s["end"].alias("end"), r["tier"].alias("tier"), r["label"].alias("label")),
            ),
        )
    )
    stated = F.flatten(
        F.transform(
            phrases,
            lambda p: F.transform(
                _places(words, p["pattern"]), lambda s: F.struct(s["first"].alias("first"), s["end"].alias("end"), p["label"].alias("label"))
            ),
        )
    )
    return (
        read.withColumn("present", F.when(words.isNotNull(), present))
        .withColumn("phrases", F.when(words.isNotNull(), stated))
        .withColumn("notices", F.when(F.size("present") > 0, _uncovered(spans)))
        .select("doc_id", "n_words", *(F.coalesce(c, F.array()).alias(c) for c in ("phrases", "notices")))
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the fixed phrases), ``first_word`` and
    ``last_word`` (their first and last start, or null), ``base_labels``, ``labels`` (with those
    of the rules), ``score`` (confidence of the surest detection, 0 without one) and ``notices``.
    """
    found = find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    firsts = F.transform("phrases", lambda p: p["first"])
    base = F.transform("phrases", lambda p: p["label"])
    named = F.array_distinct(F.concat(base, F.transform("notices", lambda n: n["label"])))
    sure = F.element_at(F.array(*map(F.lit, CONFIDENCE)), F.array_min(F.transform("notices", lambda n: n["tier"])) + 1)
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(firsts).alias("first_word"),
        F.array_max(firsts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(named), ",").alias("labels"),
        F.when(F.size("notices") > 0, sure).when(F.size("phrases") > 0, F.lit(CONFIDENCE[-1])).otherwise(0.0).alias("score"),
        "notices",
    )
