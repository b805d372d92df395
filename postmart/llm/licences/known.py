"""Built-in licences: full texts and standard headers from ``texts``, plus one-line notices."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from postmart.storage.scratch import create_literal_df

# Templates for one-line licence notices.
NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "This software is released under {}",
    "License: {}",
)

# Common licence names by SPDX identifier. The first name is also the title of the full text.
LICENCE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "Expat License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}

# GNU licences and their versions, and Creative Commons terms and their combinations.
GNU_LICENCES = {
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
}
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENCES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def known_licences(spark: SparkSession) -> DataFrame:
    """Return one (licence_id, text) row per accepted text variant. Add rows to extend the scan."""
    variants = [("LicenseRef-All-Rights-Reserved", "All rights reserved.")]
    for path in sorted(Path(__file__).parent.glob("texts/*.txt")):
        licence_id, text = path.stem, path.read_text(encoding="utf-8")
        variants.append((licence_id, text))
        for name in LICENCE_NAMES.get(licence_id, [])[:1]:
            titles = (name, f"The {name}", f"The {name} ({licence_id})")
            variants += [(licence_id, f"{title}\n{text}") for title in titles]
    for licence_id, names in _all_names().items():
        variants.append((licence_id, f"SPDX-License-Identifier: {licence_id}"))
        variants += [
            (licence_id, template.format(article + name))
            for name in sorted({*names, licence_id, f"{licence_id} License"})
            for article in ("", "the ", "a ")
            for template in NOTICE_TEMPLATES
        ]
    rows = [{"licence_id": licence_id, "text": text} for licence_id, text in variants]
    return create_literal_df(spark, rows, "licence_id string, text string")


def _all_names() -> dict[str, list[str]]:
    names = dict(LICENCE_NAMES)
    for acronym, (name, versions) in GNU_LICENCES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            aliases = [
                f"{name}, version {short_version}",
                f"{name} v{version}",
                f"{acronym}v{short_version}",
            ]
            names[f"{acronym}-{version}-only"] = aliases
            names[f"{acronym}-{version}-or-later"] = [
                f"{alias} or later" for alias in aliases
            ]
    for terms in CC_LICENCES:
        aliases = "-".join(CC_TERMS[term] for term in terms.split("-"))
        for version, scope in CC_VERSIONS.items():
            names[f"CC-{terms}-{version}"] = [
                f"Creative Commons {aliases} {version} {scope} License"
            ]
    return names
