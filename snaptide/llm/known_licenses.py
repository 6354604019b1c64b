"""Built-in licence texts and notices, keyed by SPDX identifier."""

import re
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace

# Licence categories, ordered from least to most restrictive.
LICENSE_TERMS = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
)

# Maps each variant word stem found in licence texts to its canonical form.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Maps each SPDX identifier to its category, followed by its aliases.
_LICENSE_NAMES = {
    "0BSD": ("permissive", "Zero-Clause BSD"),
    "AGPL-3.0": ("copyleft", "AGPLv3", "GNU Affero General Public License, version 3"),
    "Apache-2.0": ("permissive", "Apache License 2.0", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "CC-BY-NC-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": (
        "no-derivatives",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC0-1.0": ("public-domain", "CC0", "CC0 1.0 Universal"),
    "GFDL-1.2": ("copyleft", "GNU Free Documentation License, version 1.2"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, version 1.3"),
    "GPL-1.0": ("copyleft", "GNU General Public License, version 1"),
    "GPL-2.0": (
        "copyleft",
        "GPLv2",
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
    ),
    "GPL-3.0": (
        "copyleft",
        "GPLv3",
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
    ),
    "ISC": ("permissive",),
    "LGPL-2.0": ("copyleft", "GNU Library General Public License, version 2"),
    "LGPL-2.1": (
        "copyleft",
        "LGPLv2.1",
        "GNU Lesser General Public License, version 2.1",
    ),
    "LGPL-3.0": ("copyleft", "LGPLv3", "GNU Lesser General Public License, version 3"),
    "MIT": ("permissive", "Expat"),
    "MPL-1.1": (
        "copyleft",
        "Mozilla Public License 1.1",
        "Mozilla Public License, version 1.1",
    ),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License 2.0",
        "Mozilla Public License, version 2.0",
    ),
    "Unlicense": ("public-domain",),
}

# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = (
    "Distributed under",
    "Licensed under",
    "Released under",
    "This project is licensed under",
    "This work is licensed under",
    "License:",
    "SPDX-License-Identifier:",
)

# Published texts of the short licences and the Apache file header.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
LICENSE_TEXTS = {
    "0BSD": _ISC.format(""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "ISC": _ISC.format(_ISC_CONDITION),
    "MIT": _MIT,
}

# SHA-256 digests of the normalized published texts of the long licences. Where a licence has two, the second
# excludes the appendix on how to apply it. Recompute these whenever the normalization changes.
_DIGESTS = {
    "0872d5f29249d3e6a555149f4cc2f8040b9bad1f1862746cf930bf8c9637b589": "Apache-2.0",
    "dba2767b2e5a764d116e7d98d941ad962204cf737e77796bcb6113a606158fde": "Apache-2.0",
    "06e7a72726f77ea1bb6cde2266878eb83b45a3cff7fe529cb8d9b9f4a9e52188": "CC0-1.0",
    "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de": "GFDL-1.2",
    "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723": "GFDL-1.3",
    "7322acc694eca8d3f7afe8d8217075356a4a367594faa308e0173f8548438a49": "GPL-1.0",
    "84ce413d19d34006463204be3fa00ed908ee82c70b815f9739e1e016462807d1": "GPL-1.0",
    "d7d70a5bb547336d490619ac3c6e599c9833a73adf9df81d04b5aeb2e780a43f": "GPL-2.0",
    "f9fc899c93bd744c70a0e48c2bc663cb904023ebd364b4db06be4be809ef7119": "GPL-2.0",
    "875df70df17167d49eb375b5d7eeec9a3f83e3c2b160e2349a2edf6879c38a64": "GPL-3.0",
    "45edc86f292eec71dbadca392f1f18bdfd5bb6a6282344d9638992b552d27a42": "GPL-3.0",
    "f62dd3f57d2677b01d5d16a02285206a89d25a40d1f8b41f48f3a27ff355ba62": "LGPL-2.0",
    "4644167a2d957416bb15900d695d3797b4df4f8f93d2849e937cfd165c201f93": "LGPL-2.0",
    "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb": "LGPL-2.1",
    "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40": "LGPL-2.1",
    "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d": "LGPL-3.0",
    "6a2e5fe9aa888137ba68880094f7658663599c6ecb33780114819b143a4e6829": "MPL-1.1",
    "5766bd7420add5715dfdc82f0be976cf7d75a468a2ed566cd62c1dd7c4990200": "MPL-2.0",
}


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in licence texts and notices, with columns ``license``, ``terms`` and ``text``."""
    return spark.createDataFrame(
        pa.table(list(zip(*_generate_license_texts())), ["license", "terms", "text"])
    )


def load_known_digests(spark: SparkSession) -> DataFrame:
    """Return ``license``, ``terms`` and ``digest`` for the long licences, whose full texts are not bundled."""
    rows = [
        (spdx_id, _LICENSE_NAMES[spdx_id][0], digest)
        for digest, spdx_id in _DIGESTS.items()
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["license", "terms", "digest"])
    )


def read_licenses(spark: SparkSession, directory: str, terms: str) -> DataFrame:
    """Read additional licence texts from a directory of ``LICENSE-ID.txt`` files, labelling each with ``terms``."""
    license_id = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    files_df = spark.read.text(directory, wholetext=True)
    return files_df.select(
        license_id.alias("license"),
        lit(terms).alias("terms"),
        col("value").alias("text"),
    )


def _generate_license_texts() -> Iterator[tuple[str, str, str]]:
    yield "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."
    for spdx_id, (terms, *aliases) in _LICENSE_NAMES.items():
        for name in (spdx_id, *aliases):
            articles = ("", "the", "a") if spdx_id.startswith("CC") else ("", "the")
            for notice_parts in product(
                _NOTICE_PREFIXES, articles, [name], ("", "License")
            ):
                yield spdx_id, terms, " ".join(notice_parts)
        if spdx_id in LICENSE_TEXTS:
            titles = ("", f"{spdx_id} License", f"The {spdx_id} License ({spdx_id})")
            bulleted_text = re.sub(r"(?m)^\d\. ", "* ", LICENSE_TEXTS[spdx_id])
            for title, text in product(
                titles, dict.fromkeys([LICENSE_TEXTS[spdx_id], bulleted_text])
            ):
                yield spdx_id, terms, title + text
