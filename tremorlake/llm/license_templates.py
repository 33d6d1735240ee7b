"""Text templates for detecting common licences, keyed by SPDX identifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROPRIETARY = "LicenseRef-Proprietary"

# Common names for each licence. Each is used as a template both on its own and prefixed with "Licensed under".
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    ],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "Unlicense": ["the Unlicense"],
}

# The standard GNU licence notice, and the name and version to substitute for each variant.
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
    "later version."
)
_GNU_VARIANTS = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

# The grant and conditions of the BSD 2-Clause licence.
_BSD_NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)

# Standard headers or grant clauses for the other licences.
_NOTICES = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied."
    ),
    "BSD-2-Clause": _BSD_NOTICE,
    "BSD-3-Clause": (
        f"{_BSD_NOTICE} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    PROPRIETARY: "All rights reserved.",
}


def build_common_templates(spark: SparkSession) -> DataFrame:
    """Build (`license`, `text`) templates for twenty licences. Add rows to cover other licences or full texts."""
    name_pairs = [
        (spdx_id, name) for spdx_id, names in _LICENSE_NAMES.items() for name in names
    ]
    id_pairs = [(spdx_id, spdx_id) for spdx_id in _LICENSE_NAMES]
    templates = [
        *name_pairs,
        *(
            (spdx_id, f"Licensed under {name}")
            for spdx_id, name in name_pairs + id_pairs
        ),
        *(
            (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id in _LICENSE_NAMES
        ),
        *(
            (spdx_id, _GNU_NOTICE.format(*parts))
            for spdx_id, parts in _GNU_VARIANTS.items()
        ),
        *_NOTICES.items(),
    ]
    licenses, texts = (F.lit(list(values)) for values in zip(*templates, strict=True))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(licenses, texts)))
        .toDF("license", "text")
    )
