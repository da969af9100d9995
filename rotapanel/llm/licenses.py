"""Find license notices in texts by their wording."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotapanel.llm.common import read_table
from rotapanel.llm.containment import find_contained, words

#: Notices by which works name their license: license, then wording.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    (
        "GPL",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    (
        "AGPL-3.0",
        "if you modify the Program, your modified version must prominently offer all users interacting with it remotely "
        "through a computer network",
    ),
    ("ISC", "Licensed under the ISC License"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software without "
        "specific prior written permission",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("EPL", "THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"),
)
#: Sentences by which full license texts name themselves; those of one family share most others.
FULL_TEXTS = (
    (
        "Apache-2.0",
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 '
        "through 9 of this document.",
    ),
    (
        "GPL-2.0",
        "This License applies to any program or other work which contains a notice placed by the copyright holder saying "
        "it may be distributed under the terms of this General Public License.",
    ),
    ("GPL-3.0", '"This License" refers to version 3 of the GNU General Public License.'),
    ("AGPL-3.0", '"This License" refers to version 3 of the GNU Affero General Public License.'),
    (
        "LGPL-2.1",
        "other authorized party saying it may be distributed under the terms of this Lesser General Public License",
    ),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3"),
    ("MPL-2.0", "Source Code Form to which the initial Contributor has attached the notice in Exhibit A"),
    (
        "CC0-1.0",
        "Certain owners wish to permanently relinquish those rights to a Work for the purpose of contributing to a "
        "commons of creative, cultural and scientific works",
    ),
)

#: Notices of fewer words must be there in full: one other word can name another license.
SHORT_WORDS = 20


def find_licenses(documents: DataFrame, notices: DataFrame) -> DataFrame:
    """Notices (``item_id``, ``license``, ``text``) found in documents, with the share of their wording that is there.

    Texts are compared in overlapping windows. Null and empty texts have no notice.
    """
    found = find_contained(documents, notices, overlapping=True, few_items=True)
    least = F.when(F.size(words(F.col("text"))) < SHORT_WORDS, 1.0).otherwise(0.0)
    return (
        found.join(notices.select("item_id", "license", least.alias("least")), "item_id")
        .where("containment >= least")
        .select("doc_id", "license", "item_id", "containment")
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents: a row for each document and notice."""
    notices = spark.createDataFrame([(i, *row) for i, row in enumerate(NOTICES + FULL_TEXTS)], "item_id int, license string, text string")
    return find_licenses(read_table(spark, folder, "documents"), notices)
