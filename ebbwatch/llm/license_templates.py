"""Templates for the license scan: public license names and their standard notice texts."""

from __future__ import annotations

import math
import re
from typing import NamedTuple

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """A reference text, matched by its n-grams of `width` words.

    Diagonals at most `slack` apart belong to the same match, so up to `slack` words may be inserted or deleted
    at any one position. A match must score at least `min_score`.
    """

    label: str
    text: str
    width: int
    slack: int
    min_score: float


def phrase_template(label: str, text: str) -> Template:
    """Build an exact-match template for a phrase of two or more words."""
    return Template(label, text, width=2, slack=0, min_score=1.0)


def notice_template(label: str, text: str) -> Template:
    """Build a fuzzy-match template that tolerates filled-in names and changed words.

    The slack covers the longest insertion that `min_score` allows, so only the score can reject a match.
    """
    length = len(re.findall(WORD_PATTERN, text.lower()))
    min_score = 0.6
    return Template(
        label,
        text,
        width=4,
        slack=math.ceil(length / min_score) - length,
        min_score=min_score,
    )


MAIN_NAMES = (
    phrase_template("gpl", "gnu general public license"),
    phrase_template("apache", "apache license"),
    phrase_template("cc-by", "cc by"),
    phrase_template("mit", "mit license"),
)

OTHER_NAMES = (
    phrase_template("agpl", "gnu affero general public license"),
    phrase_template("lgpl", "gnu lesser general public license"),
    phrase_template("gfdl", "gnu free documentation license"),
    phrase_template("mpl", "mozilla public license"),
    phrase_template("epl", "eclipse public license"),
    phrase_template("bsd", "bsd license"),
    phrase_template("cc-by", "creative commons attribution"),
    phrase_template("cc-by-nc", "cc by nc"),
    phrase_template("cc-by-nd", "cc by nd"),
    phrase_template("cc-by-sa", "cc by sa"),
    phrase_template("rights-reserved", "all rights reserved"),
)

NOTICES = (
    notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    notice_template(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    notice_template(
        "gnu",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    notice_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    notice_template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
)

TEMPLATES = MAIN_NAMES + OTHER_NAMES + NOTICES
