"""License scans: ordered signature rules over the words of a text.

A text is reduced to its lower-case words joined by single spaces, so rules needn't care for case,
punctuation or line breaks.  Every rule has a keyword, and its regex only runs on texts that hold the
keyword; most texts hold none and are done after one look.  Detections are word intervals.  One that
lies within an interval of higher priority is suppressed: "mit license" within "gnu general public
license" never arises, but "cc by" within "cc by nc 4 0" does.  Base phrases are counted at all their
places and never suppressed.

Everything is a DataFrame expression on the row's own text: nothing is shuffled, and no row depends
on another.

Defined results: null, blank and wordless texts have no words and no labels, and score 0; very long
texts and those full of matches take time in proportion to their length; repeated rows are judged alike; an empty table gives an empty result; output columns replace input columns of
the same name.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, functions as F

from reelwise.llm.text import bind

#: Priorities go from 1 to this.
PRIORITIES = 9
#: Detections that are judged in one part.
PART = 512
# Stand around matches; words never hold control characters.
_OPEN, _CLOSE = "\x01", "\x02"
#: Phrases whose places are always counted, and their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Written by hand: label, priority (1 to 9, also how sure the wording is), keyword, wording.  In a
# wording a space stands for a word boundary; regexes may use any word, but not spaces of their own.
SINGLE = [
    ("apache-2.0", 9, "apache", "apache license( version)? 2( 0)?"),
    ("apache-1.1", 9, "apache", "apache( software)? license( version)? 1 1"),
    ("apache", 6, "apache", "apache( software)? license"),
    ("mit", 8, "mit", "(the )?mit license"),
    ("mit", 5, "mit", "licensed under( the)? mit"),
    ("mit", 9, "permission", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", 8, "isc", "(the )?isc license"),
    ("isc", 9, "permission", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd-2-clause", 9, "bsd", "(simplified bsd|bsd 2 clause|2 clause bsd)( license)?"),
    ("bsd-3-clause", 9, "bsd", "(new bsd|modified bsd|bsd 3 clause|3 clause bsd)( license)?"),
    ("bsd-4-clause", 9, "bsd", "(original bsd|bsd 4 clause|4 clause bsd)( license)?"),
    ("bsd", 6, "bsd", "bsd( style)? license"),
    ("bsd", 8, "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2.0", 9, "mozilla", "mozilla public license( version| v)? v?2( 0)?"),
    ("mpl-1.1", 9, "mozilla", "mozilla public license( version| v)? v?1 1"),
    ("mpl", 6, "mozilla", "mozilla public license"),
    ("epl-2.0", 9, "eclipse", "eclipse public license( version| v)? v?2( 0)?"),
    ("epl-1.0", 9, "eclipse", "eclipse public license( version| v)? v?1( 0)?"),
    ("epl", 6, "eclipse", "eclipse public license"),
    ("eupl", 7, "european", "european union public licen[cs]e"),
    ("cddl", 7, "cddl", "cddl( version| v)?( 1 [01])?"),
    ("cddl", 8, "distribution", "common development and distribution license"),
    ("cpl-1.0", 7, "common", "common public license"),
    ("osl-3.0", 7, "open", "open software license"),
    ("afl-3.0", 7, "academic", "academic free license"),
    ("artistic-2.0", 9, "artistic", "artistic license 2( 0)?"),
    ("artistic", 6, "artistic", "artistic license"),
    ("bsl-1.0", 8, "boost", "boost software license"),
    ("busl-1.1", 8, "business", "business source license"),
    ("sspl-1.0", 8, "server", "server side public license"),
    ("elastic-2.0", 7, "elastic", "elastic license( 2 0)?"),
    ("zlib", 7, "zlib", "zlib( libpng)? license"),
    ("libpng", 7, "libpng", "libpng license"),
    ("unlicense", 7, "unlicense", "(the )?unlicense"),
    ("wtfpl", 7, "wtfpl", "wtfpl"),
    ("wtfpl", 8, "fuck", "do what the fuck you want to public license"),
    ("psf-2.0", 7, "python", "python software foundation license"),
    ("php-3.01", 7, "php", "php license"),
    ("ruby", 7, "ruby", "ruby license"),
    ("vim", 7, "vim", "vim license"),
    ("openssl", 7, "openssl", "openssl license"),
    ("ofl-1.1", 8, "sil", "sil open font license"),
    ("ofl-1.1", 7, "ofl", "ofl( version)? 1 1"),
    ("ms-pl", 8, "microsoft", "microsoft public license"),
    ("ms-rl", 8, "microsoft", "microsoft reciprocal license"),
    ("cecill", 7, "cecill", "cecill( [abc])?( license)?"),
    ("odbl-1.0", 8, "database", "open (data commons open )?database license"),
    ("odbl-1.0", 7, "odbl", "odbl( 1 0)?"),
    ("odc-by-1.0", 8, "commons", "open data commons attribution license"),
    ("pddl-1.0", 8, "dedication", "public domain dedication and license"),
    ("cc0-1.0", 8, "cc0", "cc0( 1 0)?( universal)?"),
    ("cc0-1.0", 8, "commons", "creative commons zero"),
    ("public-domain", 6, "domain", "(in|into|to) the public domain"),
    ("public-domain", 5, "domain", "public domain"),
    ("gfdl", 8, "documentation", "(gnu )?free documentation license"),
    ("beerware", 7, "beerware", "beerware( license)?"),
    ("openrail", 7, "openrail", "openrail( m)?( license)?"),
    ("proprietary", 6, "proprietary", "proprietary and confidential"),
    ("proprietary", 6, "permission", "without( the)?( prior)?( express)? written permission"),
    ("proprietary", 5, "reproduction", "unauthori[sz]ed reproduction( or distribution)?"),
    ("all-rights-reserved", 4, "reserved", "all rights( are)? reserved"),
    ("all-rights-reserved", 5, "rechte", "alle rechte vorbehalten"),
    ("all-rights-reserved", 5, "droits", "tous droits réservés"),
    ("all-rights-reserved", 5, "derechos", "todos los derechos reservados"),
    ("copyright-notice", 2, "copyright", "copyright( c)?( [12][0-9]{3})+"),
    ("other-license", 1, "licensed", "licensed under( the)? [^ ]+"),
]
# Creative Commons and GNU licenses come in all combinations of terms and versions.
CC_TERMS = {"by": "attribution", "by sa": "attribution share ?alike", "by nc": "attribution non ?commercial",
            "by nd": "attribution no ?deriv(ative)?s", "by nc sa": "attribution non ?commercial share ?alike",
            "by nc nd": "attribution non ?commercial no ?deriv(ative)?s"}
CC_VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0"]
GNU = {"gpl": ("general", ["1", "2", "3"]), "lgpl": ("(lesser|library) general", ["2", "2 1", "3"]), "agpl": ("affero general", ["1", "3"])}


def signature_rules() -> list[tuple[str, int, str, str]]:
    """All rules, in order: label, priority, keyword, wording."""
    rules = list(SINGLE)
    for (short, long), version in product(CC_TERMS.items(), [*CC_VERSIONS, ""]):
        label = "-".join(filter(None, ["cc", *short.split(), version.replace(" ", ".")]))
        end, sure = (f" {version}", 9) if version else ("", 6)
        rules.append((label, sure, "cc", f"cc {short}{end}"))
        rules.append((label, sure, "commons", f"creative commons {long}( international| unported| generic)?( license)?{end}"))
    for short, (name, versions) in GNU.items():
        for version in versions:
            number = version if " " in version else f"{version}( 0)?"
            label = f"{short}-{version.replace(' ', '.')}" + ("" if " " in version else ".0")
            named = f"((gnu )?{name} public license( {short})?|(gnu )?{short})( version| v)? v?{number}"
            glued = f"(gnu )?{short}v{number}"
            for wording, keyword in ((named, "public"), (named, short), (glued, f"{short}v{version[0]}")):
                rules.append((f"{label}-or-later", 9, keyword, f"({wording})( of the license)? or( at your option)?( any)? later( version)?"))
                rules.append((f"{label}-only", 9, keyword, f"({wording}) only"))
                rules.append((label, 8, keyword, wording))
        rules.append((short, 6, "public", f"(gnu )?{name} public license"))
        rules.append((short, 4, short, f"(gnu )?{short}"))
    return rules


def _regex(wording: str) -> str:
    return f" {wording}(?= )"


def _places(line: Column, pattern: Column) -> Column:
    """First word and one past the last word of every match; each word of ``line`` follows a space.

    Matches are put between two control characters, which no word holds, and the words that got one are
    looked up, so the work grows with the length of the text and not with matches times length.
    """
    marked = F.regexp_replace(line, pattern, F.lit(f"{_OPEN}$0{_CLOSE}"))
    with_mark = lambda words, mark: F.filter(F.transform(words, lambda w, i: F.when(F.contains(w, F.lit(mark)), i)), F.isnotnull)
    spans = lambda words: F.arrays_zip(with_mark(words, _OPEN).alias("start"), with_mark(words, _CLOSE).alias("end"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return bind(marked, lambda m: F.when(F.contains(m, F.lit(_OPEN)), bind(F.split(m, " "), spans)).otherwise(none))


def unsuppressed(found: Column) -> Column:
    """Detections, each once and in text order, that lie in no interval of higher priority and in no
    wider one of their own.

    Whatever can suppress a detection comes before it in order of start, width and priority.  So one
    pass is enough, which remembers the interval that reaches furthest for each priority.  It writes one
    sign a detection, 1 if it stands, and in parts of ``PART``: every step copies what was written so far.
    """
    order = F.array_sort(F.transform(found, lambda d: F.struct(
        d["start"].alias("start"), (-d["end"]).alias("back"), (-d["priority"]).alias("rank"), d["label"].alias("label"))))
    begin = F.struct(F.array_repeat(F.struct(F.lit(0).alias("end"), F.lit(0).alias("start")), PRIORITIES).alias("reach"),
                     F.lit(None).cast("struct<start:int,back:int,rank:int,label:string>").alias("last"), F.lit("").alias("signs"))

    def step(a: Column, d: Column) -> Column:
        end, at = -d["back"], -d["rank"] - 1
        within = F.exists(F.slice(a["reach"], at + 2, F.lit(PRIORITIES)), lambda r: r["end"] >= end)
        own = F.get(a["reach"], at)
        wider = (own["end"] > end) | ((own["end"] == end) & (own["start"] < d["start"]))
        return F.struct(
            F.transform(a["reach"], lambda r, p: F.when((p == at) & (r["end"] < end), F.struct(end.alias("end"), d["start"].alias("start")))
                        .otherwise(r)).alias("reach"),
            d.alias("last"),
            F.concat(a["signs"], F.when(within | wider | d.eqNullSafe(a["last"]), "0").otherwise("1")).alias("signs"))

    def add_part(a: Column, part: Column) -> Column:
        fresh = F.struct(a["reach"].alias("reach"), a["last"].alias("last"), F.lit("").alias("signs"))
        return bind(F.aggregate(part, fresh, step), lambda b: F.struct(
            b["reach"].alias("reach"), b["last"].alias("last"), F.concat(a["signs"], b["signs"]).alias("signs")))

    def standing(ds: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(ds) / PART).cast("int")), lambda i: F.slice(ds, i * PART + 1, F.lit(PART)))
        signs = F.aggregate(parts, begin, add_part, lambda a: F.split(a["signs"], ""))
        return bind(signs, lambda s: F.filter(ds, lambda d, i: F.get(s, i) == "1"))

    kept = F.when(F.size(found) > 0, bind(order, standing)).otherwise(F.slice(order, 1, 0))
    return F.transform(kept, lambda d: F.struct(
        d["label"].alias("label"), (-d["rank"]).alias("priority"), d["start"].alias("start"), (-d["back"]).alias("end")))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` of the
    base phrases; ``detections`` (label, priority, word interval) that no other suppresses; ``labels``
    of both kinds; and ``score``, how sure the surest detection is."""
    rules = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(p).alias("priority"), F.lit(k).alias("keyword"), F.lit(_regex(w)).alias("regex"))
                      for label, p, k, w in signature_rules()])
    base = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(_regex(w)).alias("regex")) for w, label in BASE.items()])
    keywords = F.array(*[F.lit(k) for k in sorted({k for _, _, k, _ in signature_rules()} | {w.split()[-1] for w in BASE})])
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    line = F.concat(F.lit(" "), F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "), F.lit(" "))
    found_type = "array<struct<label:string,priority:int,start:int,end:int>>"
    worded = (docs.withColumn("_words", F.array_remove(F.split(line, " "), ""))
              .withColumn("_keys", F.array_intersect(keywords, "_words"))
              .withColumn("_line", F.when(F.size("_keys") > 0, F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" "))))
              .withColumn("n_words", F.size("_words").cast("long")).drop("_words"))

    def detect(table: Column, priority) -> Column:
        spans = F.flatten(F.transform(table, lambda r: F.transform(_places(F.col("_line"), r["regex"]), lambda s: F.struct(
            r["label"].alias("label"), priority(r).alias("priority"), s["start"].alias("start"), s["end"].alias("end")))))
        return F.when(F.col("_line").isNotNull(), spans).otherwise(F.array().cast(found_type))

    gated = F.filter(rules, lambda r: F.array_contains(F.col("_keys"), r["keyword"]))
    found = worded.withColumns({"_base": detect(base, lambda r: F.lit(0)), "_all": detect(gated, lambda r: r["priority"])})
    names = lambda xs: F.transform(xs, lambda d: d["label"])
    joined = lambda xs: F.array_join(F.array_sort(F.array_distinct(xs)), ",")
    return (found.withColumn("detections", unsuppressed(F.col("_all"))).withColumns({
        "n_base": F.size("_base").cast("long"),
        "first_word": F.array_min(F.transform("_base", lambda d: d["start"])).cast("long"),
        "last_word": F.array_max(F.transform("_base", lambda d: d["start"])).cast("long"),
        "base_labels": joined(names(F.col("_base"))),
        "labels": joined(F.concat(names(F.col("_base")), names(F.col("detections")))),
        "score": F.coalesce(F.array_max(F.transform("detections", lambda d: d["priority"])), F.lit(0)) / 10,
    }).drop("_keys", "_line", "_base", "_all"))
