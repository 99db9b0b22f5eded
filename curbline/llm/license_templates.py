"""Licence notice templates. Square brackets mark the key phrases that a text must contain word for word."""

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    wording: str


# Short phrases that identify a licence family.
FAMILY_PHRASES = (
    Template("cc-by", "[CC BY]"),
    Template("gpl", "[General Public License]"),
    Template("reserved", "[All rights reserved]"),
)

# Standard notices and opening sentences of widely used public licences.
NOTICES = (
    Template("agpl", "under the terms of the GNU [Affero General Public License]"),
    Template("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    Template("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided"
        " that the following conditions are met",
    ),
    Template("bsd", "[SPDX-License-Identifier: BSD]"),
    Template("bsl-1.0", "Distributed under the [Boost Software License], Version 1.0"),
    Template("cc-by", "licensed under a [Creative Commons Attribution] License"),
    Template("cc-by-nc", "[CC BY-NC]"),
    Template("cc-by-nc", "Creative Commons [Attribution-NonCommercial]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-nd", "Creative Commons [Attribution-NoDerivatives]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "Creative Commons [Attribution-ShareAlike]"),
    Template("cc0-1.0", "[CC0 1.0] Universal"),
    Template("epl", "made available under the terms of the [Eclipse Public License]"),
    Template("gpl-2.0", "GNU [General Public License], [version 2]"),
    Template(
        "gpl-2.0",
        "GNU [General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    Template("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    Template("gpl-3.0", "GNU [General Public License], [version 3]"),
    Template(
        "gpl-3.0",
        "GNU [General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    Template("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is"
        " hereby granted",
    ),
    Template("lgpl", "under the terms of the GNU [Lesser General Public License]"),
    Template("mit", "under the [MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software [without restriction]',
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

TEMPLATES = FAMILY_PHRASES + NOTICES
