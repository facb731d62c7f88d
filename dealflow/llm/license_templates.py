"""Text templates for detecting license declarations in documents."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text snippet and its label.

    Related licenses can differ by only a word or two, so a match also requires `key`, a phrase from the text,
    to match word for word. If `key` equals `text`, the template is a license name and its mentions are counted.
    """

    label: str
    text: str
    key: str


def name(label: str, phrase: str) -> Template:
    """Create a license name template from a short phrase that must match word for word."""
    return Template(label, phrase, phrase)


NAME_TEMPLATES = (
    name("mit", "under the MIT License"),
    name("apache-2", "Apache License, Version 2"),
    name("cc-by-nc", "CC BY-NC"),
)

# Excerpts from the published texts of common licenses and their officially recommended notices.
NOTICE_TEMPLATES = (
    Template("all-rights-reserved", "All rights reserved", "rights reserved"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
        "free of charge",
    ),
    Template(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "apache.org/licenses/LICENSE-2.0",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "source and binary forms",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        "with or without fee",
    ),
    Template(
        "gpl-2",
        "licensed under the GNU General Public License, version 2",
        "General Public License version 2",
    ),
    Template(
        "gpl-3",
        "licensed under the GNU General Public License, version 3",
        "General Public License version 3",
    ),
    Template(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation",
        "GNU General Public",
    ),
    Template(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        "Lesser General Public",
    ),
    Template(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        "Affero General Public",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License",
    ),
    Template(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        "Attribution 4.0",
    ),
    Template(
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Attribution-ShareAlike",
    ),
    Template(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Attribution-NonCommercial",
    ),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication", "CC0"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
