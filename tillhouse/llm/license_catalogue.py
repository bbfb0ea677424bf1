"""Known licence texts and notices, as DataFrames of ``license_id`` and ``text``."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    regexp_replace,
)

from tillhouse.sources import paths

# Licence names used in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("Simplified BSD License",),
    "BSD-3-Clause": ("New BSD License",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": (),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": (),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
}

# Notices are generated from every combination of subject, verb, article and name, in that order.
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "a", "the", "the terms of the")

_FIXED_NOTICES = [
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in _LICENSE_NAMES
    ),
]


def load_common_licenses(spark: SparkSession) -> DataFrame:
    """Load the bundled short licences and file headers, plus generated one-line notices."""
    texts = [
        (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
        for file in (files(__package__) / "license_texts").iterdir()
    ]
    names = [
        (license_id, name)
        for license_id, aliases in _LICENSE_NAMES.items()
        for name in (license_id, f"{license_id} License", *aliases)
    ]
    notices_df = _make_literal_df(spark, names)
    for prefixes in (_ARTICLES, _VERBS, _SUBJECTS):
        exploded_df = notices_df.withColumn("wording", explode(lit(list(prefixes))))
        notices_df = exploded_df.select(
            "license_id", concat_ws(" ", "wording", "text").alias("text")
        )
    return notices_df.union(_make_literal_df(spark, texts + _FIXED_NOTICES))


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory with one licence per file, named ``ID`` or ``ID.txt`` as in SPDX."""
    texts_df = spark.read.text(paths.escape_glob(directory), wholetext=True)
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return texts_df.select(license_id.alias("license_id"), col("value").alias("text"))


def _make_literal_df(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    ids, texts = (lit(list(column)) for column in zip(*rows))
    pairs = arrays_zip(ids.alias("license_id"), texts.alias("text"))
    return spark.range(0, 1, 1, 1).select(inline(pairs))
