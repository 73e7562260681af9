"""Licence name and notice templates used by the licence scanner."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A ``label`` for texts that contain ``wording``. Braces in the wording mark required key phrases."""

    label: str
    wording: str


# The names of four licence families.
NAME_TEMPLATES = (
    Template("gpl", "{GNU General Public License}"),
    Template("apache", "{Apache License}"),
    Template("cc-by", "{CC BY}"),
    Template("mit", "{MIT License}"),
)

# Common licence short forms and the standard notices published by licence stewards.
NOTICE_TEMPLATES = (
    Template("gpl-2.0", "{GNU General Public License, version 2}"),
    Template("gpl-3.0", "{GNU General Public License, version 3}"),
    Template(
        "gpl-2.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public License} "
        "as published by the Free Software Foundation; {either version 2} of the License",
    ),
    Template(
        "gpl-3.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public License} "
        "as published by the Free Software Foundation, {either version 3} of the License",
    ),
    Template("lgpl", "{GNU Lesser General Public License}"),
    Template("agpl", "{GNU Affero General Public License}"),
    Template("gfdl", "{GNU Free Documentation License}"),
    Template("apache-2.0", "{Apache License, Version 2.0}"),
    Template("apache-2.0", "{apache.org/licenses/LICENSE-2.0}"),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    Template("epl", "{Eclipse Public License}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {without restriction}',
    ),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template(
        "bsd-3-clause",
        "{Neither the name of} the copyright holder nor the names of its contributors may be used to "
        "{endorse or promote products} derived from this software without specific prior written permission",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Template("cc0", "{CC0 1.0}"),
    Template("cc-by", "{Creative Commons Attribution}"),
    Template("cc-by-sa", "{CC BY-SA}"),
    Template("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    Template("cc-by-nc", "{CC BY-NC}"),
    Template("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    Template("cc-by-nd", "{CC BY-ND}"),
    Template("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    Template("all-rights-reserved", "{All rights reserved}"),
)

# Words that may be rare among the templates but are common in ordinary text.
STOP_WORDS = frozenset(
    "a all and any are as be by can for from in into is it its may nor of or that the this to with you".split()
)
