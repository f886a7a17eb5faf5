"""Licence scans against a search of every place."""

import random
import re

from districtflow.llm.licenses import NEAR, NOTICES, STATEMENTS, scan_documents


def plain_scan(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)

    def places(phrase):
        phrase = phrase.split()
        return [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]

    def stands(notice):
        version, n_key = notice.version.split(), len(notice.key.split())
        near = [i + n_key + gap for i in places(notice.key) for gap in range(NEAR + 1)]
        return any(words[i : i + len(version)] == version for i in near)

    starts = [i for s in STATEMENTS for i in places(s.text)]
    base = {s.label for s in STATEMENTS if places(s.text)}
    labels = base | {n.label for n in NOTICES if stands(n)}
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels)),
    )


def test_every_place_and_label_is_found(spark):
    draw = random.Random(4)
    parts = [n.text for n in (*STATEMENTS, *NOTICES)] + [n.key for n in NOTICES]
    parts += ["Under the MIT\nLicense.", "CC BY-NC CC-BY-NC", "mit", "license", "the", "ünder", "version 2", "cc by", "\x00", "version 3", "gpl 2 0"]
    texts = [None, "", " ", "cc by nc", "x" * 100_000, "the of " * 30_000 + "APACHE license, version 2.0"]
    texts += [" ".join(draw.choice(parts) for _ in range(draw.randint(1, 12))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    rows = scan_documents(docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in rows] == [plain_scan(t) for t in texts]
    assert all((r.score > 0) == (r.labels != "") and r.score <= 1 for r in rows)
    assert scan_documents(docs.limit(0)).count() == 0


def test_file_headers_and_spdx_lines_of_gnu_licences(spark):
    header = (
        "/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {} Public"
        " License as published by\n * the Free Software Foundation, either version {} of the License, or\n * (at your option)"
        " any later version. */"
    )
    texts = {
        header.format("General", 2): "gpl-2",
        header.format("General", 3): "gpl-3",
        header.format("General", 2).replace(", either", ";"): "gpl-2",
        header.format("Library General", 2): "lgpl-2",
        header.format("Lesser General", 2.1): "lgpl-2.1",
        header.format("Lesser General", 3): "lgpl-3",
        header.format("Affero General", 3): "agpl-3",
        "// SPDX-License-Identifier: GPL-2.0-only": "gpl-2",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
        "# SPDX-License-Identifier: (BSD-3-Clause OR GPL-2.0+)": "bsd-3,gpl-2",
        "# SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
        "# SPDX-License-Identifier: AGPL-3.0-only": "agpl-3",
        "You should have received a copy of the GNU General Public License along with this program.": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in scan_documents(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_spdx_lines_and_full_names_of_other_licences(spark):
    line = "// SPDX-License-Identifier: "
    texts = {
        line + "MIT": "mit",
        line + "Apache-2.0 OR MIT": "apache-2,mit",
        line + "Apache-2.0\nSchach mit Freunden": "apache-2",
        line + "BSD-2-Clause": "bsd-2",
        line + "BSD-3-Clause": "bsd-3",
        line + "MPL-2.0": "mpl-2",
        line + "EPL-2.0": "epl-2",
        line + "BSL-1.0": "bsl-1",
        line + "EUPL-1.2": "eupl",
        line + "ISC": "isc",
        line + "CC0-1.0": "cc0",
        line + "CC-BY-SA-4.0": "cc-by-sa",
        line + "Unlicense": "unlicense",
        "Mozilla Public License Version 2.0": "mpl-2",
        "Creative Commons Attribution 4.0 International": "cc-by",
        "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa",
        "This library is GPLv3.": "gpl-3",
        "Eclipse Public License - v 2.0": "epl-2",
        "Boost Software License - Version 1.0 - August 17th, 2003": "bsl-1",
        "Licensed under the EUPL": "eupl",
        "We sang with the public of the European Union, mit Apache 2.0": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in scan_documents(docs).orderBy("doc_id").collect()] == list(texts.values())
