"""Recognise licence texts and notices by their sentences.

Every sentence of a document is normalised and looked up among known licence sentences. What
remains of a document is a short sequence of sentence names, which is matched against rules:
a licence applies if its sentences follow each other in that sequence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.llm.staging import corpus_table

# Known sentences by name, as they stand in licences and notices.
SENTENCES = {
    "mit-notice": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "permission": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'],
    "keep-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "isc-permission": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "apache-notice": ["Licensed under the Apache License, Version 2.0.", 'Licensed under the Apache License, Version 2.0 (the "License");', "SPDX-License-Identifier: Apache-2.0"],
    "redistribution": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "source-notice": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "binary-notice": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "no-endorsement": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "gpl3-notice": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License v3.0.", "SPDX-License-Identifier: GPL-3.0-only"],
    "gpl2-notice": ["This work is licensed under the GNU General Public License, version 2.", "Licensed under the GNU General Public License v2.0.", "SPDX-License-Identifier: GPL-2.0-only"],
    "gpl-free": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "gpl-no-warranty": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"],
    "gpl2-free": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", "SPDX-License-Identifier: GPL-2.0-or-later"],
    "lgpl-free": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "agpl-free": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "mpl-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "epl-notice": ["Licensed under the Eclipse Public License 2.0.", "SPDX-License-Identifier: EPL-2.0"],
    "artistic-notice": ["Licensed under the Artistic License 2.0.", "SPDX-License-Identifier: Artistic-2.0"],
    "boost-notice": ["Distributed under the Boost Software License, Version 1.0.", "SPDX-License-Identifier: BSL-1.0"],
    "zlib-permission": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:", "SPDX-License-Identifier: Zlib"],
    "cc0-notice": ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.", "SPDX-License-Identifier: CC0-1.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "reserved": ["All rights reserved."],
}
# Licences (SPDX identifiers where there is one) and the sentences that make each, in order.
RULES = [
    ("MIT", ["mit-notice"]),
    ("MIT", ["permission", "keep-notice"]),
    ("ISC", ["isc-permission"]),
    ("Apache-2.0", ["apache-notice"]),
    ("BSD-3-Clause", ["redistribution", "source-notice", "binary-notice", "no-endorsement"]),
    ("BSD-2-Clause", ["redistribution", "source-notice", "binary-notice"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-no-warranty"]),
    ("GPL-2.0-only", ["gpl2-notice"]),
    ("GPL-2.0-or-later", ["gpl2-free"]),
    ("LGPL-2.1-or-later", ["lgpl-free"]),
    ("AGPL-3.0-or-later", ["agpl-free"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("EPL-2.0", ["epl-notice"]),
    ("Artistic-2.0", ["artistic-notice"]),
    ("BSL-1.0", ["boost-notice"]),
    ("Zlib", ["zlib-permission"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("Unlicense", ["unlicense"]),
    ("All rights reserved", ["reserved"]),
]


def _inner_marks() -> str:
    """Pattern of the places inside known sentences that look like the end of one: the word
    and mark before the blank, and the word after it. Comment signs may stand between."""
    text = " | ".join(s for all_ in SENTENCES.values() for s in all_)
    found = sorted(set(re.findall(r"(\w+[.;:!?])\s+(\w+)", text)))
    return "|".join(rf"(?<=\b{re.escape(before)})[^\p{{L}}\p{{N}}]+{after}\b" for before, after in found)


# A sentence ends at a mark before a blank, or at an empty line. It goes on where a known
# sentence does, and after a holder's name with a full stop ("Example Inc. nor the names of").
BORDER = rf"(?i)(?<=[.;:!?])(?!{_inner_marks()}|[^\p{{L}}\p{{N}}]+nor\s)\s+|\n\s*\n"
HOLDER = r"^neither the name of .+? nor the names of "


def normalised(text: Column) -> Column:
    """Lower-case words and numbers with single blanks; comment signs and list marks go."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def sentences(text: Column) -> Column:
    """Sentences of the flowing text, then single lines that speak of a licence or rights,
    since a notice may stand under a line without a full stop."""
    lines = F.filter(F.split(text, "\n"), lambda s: F.lower(s).rlike("licen[sc]e|rights reserved|public domain"))
    own = F.flatten(F.transform(lines, lambda s: F.split(s, BORDER)))
    return F.concat(F.split(text, BORDER), own)


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``license`` and ``sentences`` (names, in order) of each licence found.

    Sentences that belong to a longer rule don't count for a shorter one that is part of it; the
    shorter licence is found where its sentences stand for themselves. A document with several licences has a row for each, one without has none, also if its
    text is null or empty. Repeated rows give one result; other columns are ignored.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(s, name) for name, all_ in SENTENCES.items() for s in all_], "sentence string, name string")
    known = known.select(normalised(F.col("sentence")).alias("sentence"), "name").distinct()
    rows = docs.select("doc_id", F.posexplode(sentences(F.col("text"))).alias("at", "sentence"))
    # A list number in front of a sentence isn't part of it.
    plain = F.regexp_replace(normalised(F.col("sentence")), r"^\d+ (?=redistribution|neither)", "")
    # Holders put their own name into the sentence about endorsement.
    plain = F.regexp_replace(plain, HOLDER, "neither the name of the copyright holder nor the names of ")
    hits = rows.select("doc_id", "at", plain.alias("sentence")).join(F.broadcast(known), "sentence")
    ordered = hits.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("at", "name")))["name"].alias("names"))
    # Each name has marks of its own, so that neighbouring licences share none.
    line = F.array_join(F.transform("names", lambda name: F.concat(F.lit("<"), name, F.lit(">"))), "")
    text = ["".join(f"<{name}>" for name in names) for _, names in RULES]
    found = []
    for i, (license_, names) in enumerate(RULES):
        left = line
        for longer in text:
            if text[i] in longer and longer != text[i]:
                left = F.replace(left, F.lit(longer), F.lit("|"))
        match = F.contains(left, F.lit(text[i]))
        found.append(F.when(match, F.struct(F.lit(license_).alias("license"), F.array(*map(F.lit, names)).alias("sentences"))))
    return ordered.select("doc_id", F.explode(F.array_compact(F.array(*found))).alias("f")).select("doc_id", "f.*")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named or quoted in the documents."""
    return find_licenses(corpus_table(spark, sf_dir, "documents"))
