"""Built-in licence reference data: public licence texts and common one-line notices."""

import json
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, get, lit, regexp_replace

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# Published text or standard file header of each licence, keyed by SPDX identifier.
LICENSE_TEXTS = {
    "0BSD": f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice
appear in all copies.\n{_ISC_DISCLAIMER}""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Canonical digests of long licences, both as published and without the appendix after the terms.
DIGESTS = {
    "Apache-2.0": (
        "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2",
        "24ba171ebbbd6eca7b8e3ff38b568cbcf55acee49ca31ff39168122f6ddc98fe",
    ),
    "CC0-1.0": ("908f7e4cf2d7bd3b70c816f652cefc83b24cc66abf27bceef5b28d9cdd4a148e",),
    "GFDL-1.2": ("450e2698788e3550bf5ab60a4f03c29aa9e03b79b536585688be1cdc0e2fbc68",),
    "GFDL-1.3": ("173cd8bcb31e4bd2e23f1b47a5c832d0c3ab401f661aa6ad11b7834b38fc20b8",),
    "GPL-1.0": (
        "c306b3615801c36b1db5bea9ea7a151745b51407263b2ad066cec7e2dcf13f6b",
        "0460830f1601ab5f615dd93818221b48820590af661686bdf540c70fe3d696a4",
    ),
    "GPL-2.0": (
        "900758e41e829e2d70e5d6efd9883ea34bd2f990abef5f05b12ece4bafa17d2b",
        "80edaf5771a2ca5e7df6a5c023beb15391e60cf1bbae81a82600bb184fecef39",
    ),
    "GPL-3.0": (
        "819b06c3996f37850917e7a4bd9811c4ff2e4e1b9fa0722a8cfb495eab6588cf",
        "8c24ccf35998bd73317aa0801f6e6cbd865514baf55f246a48a8e890d1abc3d1",
    ),
    "LGPL-2.0": (
        "62c306bba7828a02209a0800a2da19ae063811f86f71a2638a0ef1d8b335004f",
        "2894b2cb46a2c83844eec54a57337498c55bc0779fe2dbdd14bc94a567a3c32e",
    ),
    "LGPL-2.1": (
        "b62d04c0ab535d82cb96aefa3f4237155d798a1f839aca5ae98ba49f03f3bc7b",
        "303c35384a2d8ff561e8480f4d8bc87bd79ea2d92d62ba0b24d22e2c1f88f1e3",
    ),
    "LGPL-3.0": ("cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",),
    "MPL-1.1": ("a1ea0c4b634aa7b4256d56525c941092a1facf7d3e96c4ecb68ba71bc6744f7d",),
    "MPL-2.0": ("2dca1486b3652fa5c4043c17f6755fcb372a3ea6a1721c5c6dcf83806278116b",),
}

# Opening phrases and licence aliases used to generate one-line notices.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
NOTICE_ARTICLES = ("", "the", "a", "the terms of the")
UNVERSIONED_NAMES = {
    "0BSD": ("BSD Zero Clause License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 1.0 Universal"),
    "ISC": ("ISC License",),
    "MIT": ("MIT", "MIT License", "MIT License (MIT)"),
}
VERSIONED_NAMES = {
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "Apache": ("Apache License", ("2.0",)),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "MPL": ("Mozilla Public License", ("2.0",)),
}
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``text`` rows for each notice and each text with and without a title.

    Long licences have a canonical ``digest`` instead of a text.
    """
    rows = list(LICENSE_TEXTS.items())
    prefixes = list(
        map(" ".join, product(NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_ARTICLES))
    )
    for spdx_id, aliases in _build_license_aliases().items():
        rows.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        rows += [
            (spdx_id, f"{prefix} {alias}")
            for prefix, alias in product(prefixes, aliases)
        ]
        if spdx_id in LICENSE_TEXTS:
            titles = map("".join, product(("", "The "), aliases))
            rows += [
                (spdx_id, f"{title}\n{LICENSE_TEXTS[spdx_id]}") for title in titles
            ]
    rows += [
        (name, None, digest) for name, digests in DIGESTS.items() for digest in digests
    ]
    # A single JSON literal keeps the table in the JVM; a list of rows would start Python workers.
    rows_array = from_json(lit(json.dumps(rows)), "array<array<string>>")
    entries = spark.range(0, 1, numPartitions=1).select(
        explode(rows_array).alias("entry")
    )
    return entries.select(*[get("entry", i) for i in range(3)]).toDF(
        "license", "text", "digest"
    )


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read licence names and texts from a folder with one file per licence, e.g. the SPDX list."""
    name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    files = spark.read.text(folder, wholetext=True)
    return files.select(name.alias("license"), col("value").alias("text"))


def _build_license_aliases() -> dict[str, tuple[str, ...]]:
    aliases = dict(UNVERSIONED_NAMES)
    for short_name, (full_name, versions) in VERSIONED_NAMES.items():
        for version in versions:
            version_forms = dict.fromkeys([version, version.removesuffix(".0")])
            spellings = product(
                (short_name, full_name), (" ", " v", ", version "), version_forms
            )
            aliases[f"{short_name}-{version}"] = tuple(map("".join, spellings))
    for short_name, full_name in CREATIVE_COMMONS_TERMS.items():
        aliases[f"CC-{short_name}-3.0"] = (f"CC {short_name} 3.0",)
        aliases[f"CC-{short_name}-4.0"] = (
            f"CC {short_name} 4.0",
            f"Creative Commons {full_name} 4.0 International License",
        )
    return aliases
