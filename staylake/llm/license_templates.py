"""License phrases and templates, keyed by label. Matching ignores case and punctuation."""

# Phrases that identify a license when matched as an exact word sequence.
PHRASES = {
    "mit": ["under the MIT license"],
    "apache-2": ["Apache License, Version 2"],
    "cc-by-nc": ["CC BY-NC"],
}

# Full license names and excerpts from their standard notices.
TEMPLATES = {
    "agpl": ["GNU Affero General Public License"],
    "all-rights-reserved": ["All rights reserved"],
    "apache-2": [
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "cc-by-nc": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0 Universal"],
    "gpl-2": [
        "GNU General Public License, version 2",
        "Software Foundation; either version 2 of the License",
    ],
    "gpl-3": [
        "GNU General Public License, version 3",
        "Software Foundation, either version 3 of the License",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl-2": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
