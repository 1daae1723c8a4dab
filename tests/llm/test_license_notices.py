"""Labels of the notices and tags that real projects carry."""

from __future__ import annotations

import pytest

from runwright.llm.licenses import detect_licenses

PUBLISHED = "under the terms of the GNU {} as published by\n# the Free Software Foundation"
# The phrase "general public license" always adds its own label, gpl.
NOTICES = {
    "SPDX-License-Identifier: MIT": "mit",
    "// SPDX-License-Identifier: ISC": "isc",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "SPDX-License-Identifier: GPL-2.0-only": "gpl-2",
    "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3+",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1+",
    "SPDX-License-Identifier: CC0-1.0": "cc0",
    PUBLISHED.format("General Public License") + "; either version 3 of the License, or\n (at your option) any later version.": "gpl,gpl-3+",
    PUBLISHED.format("Lesser General Public License") + "; either version 2.1 of the License, or (at your option) any later version": "gpl,lgpl-2.1+",
    PUBLISHED.format("Affero General Public License") + ", version 3.": "agpl-3,gpl",
    "This tool is GPLv3 software": "gpl-3",
    "released under LGPLv3 or later": "lgpl-3+",
    "Licensed under the Apache License, Version 2.0 (the \"License\");": "apache-2",
    "Code is Apache 2.0": "apache-2",
    "the apache helicopter landed": "",
    "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
    "Distributed under the Boost Software License, Version 1.0.": "bsl-1",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": "isc",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products": "bsd-3",
    "2. Altered source versions must be plainly marked as such, and must not be misrepresented": "zlib",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "This program and the accompanying materials: Eclipse Public License v2.0": "epl-2",
    "made by hand, permits nothing": "",
}


@pytest.fixture(scope="module")
def labels(spark):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    return {r.doc_id: r.labels for r in detect_licenses(docs).collect()}


def test_notices_and_tags(labels):
    wrong = {text: labels[k] for k, (text, label) in enumerate(NOTICES.items()) if labels[k] != label}
    assert not wrong
