"""Licence recognition: known sentences in the order that a licence rule lists them.

Texts are cut into sentences after ``.``, ``!``, ``?`` or ``:`` with white space and
at line ends; as licence texts are often wrapped, they are read a second time with
single line ends as spaces. Letters are lower-cased and everything but letters and
digits becomes one space; wordings that differ from copy to copy, such as the name of
the copyright holder, get one form. Sentences that belong to a licence text get their
identifier, and a rule fits a text that holds all its identifiers in the rule's order.
Where a longer rule fits from the same sentence on, it replaces the shorter ones that
it contains: a BSD-3-Clause text is not also a BSD-2-Clause text.

Everything is built-in column expressions. The known sentences and rules below
are of fixed size; only sentences that match are shuffled, by document. Defined
results: a null or empty text and one without a known sentence give no row; a
rule counts once per document; rows that repeat an id are read as one text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sentences of widely used licence texts and notices, each under the rule that needs it, in order.
RULES: dict[str, list[str]] = {
    "MIT notice": ["Released under the MIT License."],
    "Apache-2.0 notice": ["Licensed under the Apache License, Version 2.0."],
    "GPL-3.0 notice": ["This work is licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0 notice": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0 notice": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License.",
        "You may obtain a copy of the License at",
        "See the License for the specific language governing permissions and limitations under the License."],
    "GPL-3.0-or-later": [
        "You can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "See the GNU General Public License for more details."],
    "BSD-2-Clause": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted."],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
        "this file except in compliance with the License."],
    "MPL-2.0": [
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "GPL-2.0-only": [
        "You can redistribute it and/or modify it under the terms of the GNU General "
        "Public License version 2 as published by the Free Software Foundation."],
    "GPL-2.0-or-later": [
        "You can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
        "See the GNU General Public License for more details."],
    "LGPL-2.0-or-later": [
        "You can redistribute it and/or modify it under the terms of the GNU Library General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version."],
    "LGPL-2.1-or-later": [
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version."],
    "LGPL-3.0-or-later": [
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."],
    "LGPL-3.0": [
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the "
        "GNU General Public License, supplemented by the additional permissions listed below."],
    "AGPL-3.0-or-later": [
        "You can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."],
    "CC0-1.0": [
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights "
        "(defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of "
        "authorship and/or a database (each, a \"Work\")."],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
        "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."],
    "Zlib": [
        "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original "
        "software.",
        "This notice may not be removed or altered from any source distribution."],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
        "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties "
        "to whom the Software is furnished to do so, all subject to the following:"],
}
_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement:"
_NO_ENDORSEMENT = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                   "products derived from this software without specific prior written permission.")
RULES["BSD-3-Clause"] = [*RULES["BSD-2-Clause"], _NO_ENDORSEMENT]
RULES["BSD-4-Clause"] = [*RULES["BSD-2-Clause"], _ADVERTISING, _NO_ENDORSEMENT]

# Normalised wordings that differ between copies of a licence, and the form used above.
VARIANTS = {
    r"neither the names? of [^\x01]{1,300}? (?:may|can) be used to endorse": "neither the name of the copyright holder nor the names of "
                                                                  "its contributors may be used to endorse",
    r"\x01 ?the names? of [^\x01]{1,300}? (?:may not|must not) be used to endorse or promote products derived from this software without "
    r"(?:specific )?prior written permission": "\x01neither the name of the copyright holder nor the names of its contributors may be used to "
                                    "endorse or promote products derived from this software without specific prior written permission",
    r"copy modify and distribute this software for any purpose": "copy modify and or distribute this software for any purpose",
    r"obtain one at http mozilla": "obtain one at https mozilla",
    r"is free software you can redistribute": "is free software\x01you can redistribute",
    r"general public license as published by the free software foundation version 2 of the license": "general public license version 2 "
                                                                              "as published by the free software foundation",
}


def sentences(text: Column, wrapped: bool = False) -> Column:
    """Normalised sentences in order; with ``wrapped`` only blank lines end one, besides punctuation."""
    end = r"[.!?:]\s+|\n\s*\n" if wrapped else r"[.!?:]\s+|[\r\n]+"
    marked = F.regexp_replace(F.lower(text), end, "\u0001")
    plain = F.regexp_replace(marked, r"[^\p{L}\p{N}\x01]+", " ")
    for variant, form in VARIANTS.items():
        plain = F.regexp_replace(plain, variant, form)
    return F.transform(F.split(plain, "\u0001"), lambda s: F.trim(s))


def find_licences(docs: DataFrame, rules: dict[str, list[str]] = RULES, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Per document and fitting rule: the id, ``licence``, ``first_sentence`` (0-based) and ``n_sentences``."""
    spark = docs.sparkSession
    listed = sorted({sentence for parts in rules.values() for sentence in parts})
    known = _known_sentences(spark, listed)
    text = F.col(text_column)
    views = docs.select(F.col(id_column), F.posexplode(F.array(sentences(text), sentences(text, wrapped=True))).alias("view", "parts"))
    found = (views.select(id_column, "view", F.posexplode("parts").alias("place", "sentence"))
             .join(F.broadcast(known), "sentence")
             .groupBy(id_column, "view").agg(F.array_sort(F.collect_set(F.struct("place", "code"))).alias("found")))
    found = found.withColumn("order", F.array_join(F.transform("found", lambda x: x["code"]), ""))
    codes = {name: "".join(_code(listed.index(part)) for part in parts) for name, parts in rules.items()}
    wanted = spark.createDataFrame(
        [(name, own[0], "%".join(own) + "%", _longer(own, codes.values()), len(own)) for name, own in codes.items()],
        "licence string, code string, pattern string, longer string, n_sentences int")
    starts = found.select(id_column, "view", "order", F.posexplode("found").alias("k", "at")).select(
        id_column, "view", "at.code", "at.place", F.expr("substring(order, k + 1)").alias("rest"))
    fits = starts.join(F.broadcast(wanted), "code").where(F.expr("rest LIKE pattern")).withColumn("alone", ~F.expr("rest RLIKE longer"))
    # A sentence may be seen in one reading only, so a shorter rule must stand alone in each reading that it fits.
    return fits.groupBy(id_column, "view", "licence").agg(
        F.max("alone").alias("alone"), F.min(F.when(F.col("alone"), F.col("place"))).alias("place"),
        F.first("n_sentences").alias("n_sentences")).groupBy(id_column, "licence").agg(
        F.min("alone").alias("alone"), F.min("place").alias("first_sentence"), F.first("n_sentences").alias("n_sentences")).where(
        "alone").drop("alone")


def _code(number: int) -> str:
    """One character per known sentence, none of which means anything in a pattern."""
    return chr(0x4E00 + number)


def _longer(own: str, others: Iterable[str]) -> str:
    """A pattern for the start of a text that a longer rule fits which begins alike and contains this one."""
    def contains(other: str) -> bool:
        rest = iter(other)
        return len(other) > len(own) and other[0] == own[0] and all(code in rest for code in own)

    return "^(?:" + "|".join(
        other[0] + "".join(f"[^{other[0]}{code}]*+{code}" for code in other[1:]) for other in others if contains(other)) + ")" if any(
        map(contains, others)) else "(?!)"


def _known_sentences(spark: SparkSession, listed: list[str]) -> DataFrame:
    """The normalised form of each listed sentence, with its code."""
    known = spark.createDataFrame([(_code(k), sentence) for k, sentence in enumerate(listed)], "code string, text string")
    return known.select("code", F.explode(F.filter(sentences(F.col("text")), lambda s: s != "")).alias("sentence"))
