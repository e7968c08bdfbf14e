"""Licence recognition by known sentences and ordered rules.

Sentences of well-known licences are looked for where a line or a sentence of
the text starts and ends; they may be wrapped over several lines. Only their
words count, in any case. The identifiers found, in the order of the text, are
matched against rules: a rule names the licence that an
uninterrupted sequence of identifiers stands for. Of rules that overlap, the
longest counts, so a three-clause licence is not also reported as one of two.

Null and empty texts, and texts without a known sentence, have no licence.
Repeated notices are reported once.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

#: Known licence sentences by identifier, as they read before normalisation.
SENTENCES = {
    "mit_name": ["The MIT License", "MIT License", "Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "mit_tag": ["SPDX-License-Identifier: MIT"],
    "mit_grant": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'],
    "mit_notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "apache_2_notice": ["Licensed under the Apache License, Version 2.0.", 'Licensed under the Apache License, Version 2.0 (the "License");', "Released under the Apache License, Version 2.0.", "Apache License, Version 2.0"],
    "apache_2_tag": ["SPDX-License-Identifier: Apache-2.0"],
    "gpl_name": ["GNU General Public License"],
    "gpl_3_notice": ["This work is licensed under the GNU General Public License, version 3.", "This program is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3."],
    "gpl_3_tag": ["SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "version_2": ["Version 2, June 1991"],
    "version_3": ["Version 3, 29 June 2007"],
    "version_2_1": ["Version 2.1, February 1999"],
    "version_3_affero": ["Version 3, 19 November 2007"],
    "lgpl_name": ["GNU Lesser General Public License"],
    "agpl_name": ["GNU Affero General Public License"],
    "lgpl_2_1_tag": ["SPDX-License-Identifier: LGPL-2.1-only", "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "lgpl_3_tag": ["SPDX-License-Identifier: LGPL-3.0-only", "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "agpl_3_tag": ["SPDX-License-Identifier: AGPL-3.0-only", "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "mpl_2": ["Mozilla Public License Version 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "epl_1": ["Eclipse Public License - v 1.0", "SPDX-License-Identifier: EPL-1.0"],
    "epl_2": ["Eclipse Public License - v 2.0", "SPDX-License-Identifier: EPL-2.0"],
    "boost_1": ["Boost Software License - Version 1.0 - August 17th, 2003", "SPDX-License-Identifier: BSL-1.0"],
    "artistic_2": ["The Artistic License 2.0", "SPDX-License-Identifier: Artistic-2.0"],
    "cc0_1": ["CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"],
    "unlicense": ["Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.", "SPDX-License-Identifier: Unlicense"],
    "zlib_altered": ["Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.", "SPDX-License-Identifier: Zlib"],
    "cc_by_nc_4_notice": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "cc_by_4_notice": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "cc_by_sa_4_notice": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
    "isc_grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "bsd_terms": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd_source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd_binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd_names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
}

#: The licence that each sequence of sentences stands for.
RULES = [
    ("MIT", ["mit_name"]), ("MIT", ["mit_tag"]), ("MIT", ["mit_grant", "mit_notice"]), ("MIT", ["mit_name", "mit_grant", "mit_notice"]),
    ("Apache-2.0", ["apache_2_notice"]), ("Apache-2.0", ["apache_2_tag"]),
    ("GPL-3.0", ["gpl_3_notice"]), ("GPL-3.0", ["gpl_3_tag"]), ("GPL-3.0", ["gpl_name", "version_3"]), ("GPL-2.0", ["gpl_name", "version_2"]),
    ("LGPL-2.1", ["lgpl_name", "version_2_1"]), ("LGPL-2.1", ["lgpl_2_1_tag"]), ("LGPL-3.0", ["lgpl_name", "version_3"]), ("LGPL-3.0", ["lgpl_3_tag"]),
    ("AGPL-3.0", ["agpl_name", "version_3_affero"]), ("AGPL-3.0", ["agpl_3_tag"]), ("MPL-2.0", ["mpl_2"]), ("EPL-1.0", ["epl_1"]), ("EPL-2.0", ["epl_2"]),
    ("BSL-1.0", ["boost_1"]), ("Artistic-2.0", ["artistic_2"]), ("CC0-1.0", ["cc0_1"]), ("Unlicense", ["unlicense"]), ("Zlib", ["zlib_altered"]),
    ("CC-BY-NC-4.0", ["cc_by_nc_4_notice"]), ("CC-BY-4.0", ["cc_by_4_notice"]), ("CC-BY-SA-4.0", ["cc_by_sa_4_notice"]),
    ("ISC", ["isc_grant"]), ("BSD-2-Clause", ["bsd_terms", "bsd_source", "bsd_binary"]),
    ("BSD-3-Clause", ["bsd_terms", "bsd_source", "bsd_binary", "bsd_names"]),
]


def normalise(sentence: Column) -> Column:
    """Lower-case words and numbers, one space apart; list marks at the start are left out."""
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " ")), "^[0-9] (?=[a-z])", "")


def _pattern(sentences: Sequence[str]) -> str:
    """A regular expression whose first group is any of the sentences, from one line's or sentence's start to another's end.

    Between two words may stand anything but letters and digits. A sentence's
    end or an empty line may stand there only if the known sentence has it too,
    as after the colon of an SPDX tag.
    """
    gap, end = "[^a-z0-9]", r"[.:;]\s"
    within = rf"(?!{gap}*?(?:{end}|\n\s*\n)){gap}++"

    def words(sentence: str) -> str:
        parts = re.split("([^a-z0-9]+)", re.sub("^[^a-z0-9]+|[^a-z0-9]+$", "", sentence.lower()))
        return "".join((f"{gap}++" if re.search(end, part) else within) if i % 2 else part for i, part in enumerate(parts))

    known = "|".join(words(s) for s in sorted(sentences, key=len, reverse=True))
    return rf"(?i)(?:\A|[\r\n]|{end}){gap}*+(?:[0-9]{gap}++)?({known})(?={gap}*?(?:\z|[\r\n]|{end}))"


def find_licences(docs: DataFrame, text: str = "text", sentences: Mapping[str, Sequence[str]] = SENTENCES,
                  rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> DataFrame:
    """Add ``licence_sentences`` (identifiers in order) and ``licences`` (names, sorted) to every row."""
    spark = docs.sparkSession
    texts = [(name, s) for name, group in sentences.items() for s in group]
    known = spark.createDataFrame(texts, "name string, sentence string").select(normalise(F.col("sentence")), "name").collect()
    lookup = F.create_map([F.lit(x) for pair in dict(known).items() for x in pair])
    first_words = sorted({" ".join(s.split(" ")[:2]) for s, _ in known})
    candidate = F.col(text).rlike("(?i)(" + "|".join(w.replace(" ", "[^a-z0-9]+") for w in first_words) + ")")
    none = F.array().cast("array<string>")
    quoted = F.regexp_extract_all(text, F.lit(_pattern([s for _, s in texts])), F.lit(1))
    found = F.when(candidate, F.transform(quoted, lambda s: lookup[normalise(s)])).otherwise(none)
    out = docs.drop("licence_sentences", "licences").withColumn("licence_sentences", F.coalesce(found, none))

    # Longest rules first; what a rule has matched is cut from the sequence.
    rest, names = F.concat(F.lit(","), F.array_join("licence_sentences", ",,"), F.lit(",")), []
    for licence, sequence in sorted(rules, key=lambda rule: -len(rule[1])):
        key = "," + ",,".join(sequence) + ","
        names.append(F.when(F.contains(rest, F.lit(key)), licence))
        if len(sequence) > 1:
            rest = F.replace(rest, F.lit(key), F.lit("|"))
    return out.withColumn("licences", F.when(F.size("licence_sentences") > 0, F.array_sort(F.array_distinct(F.array_compact(F.array(*names))))).otherwise(none))
