"""Templates of well-known licence notices, and labelled training data generated from them."""

from collections.abc import Iterator
from random import Random

UNKNOWN = "unknown"

# Common licence names, keyed by family.
_LICENCE_NAMES = {
    "MIT": ("MIT License", "MIT licence", "Expat License"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache-2.0 license",
        "Apache Software License",
    ),
    "BSD": (
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD-style license",
        "BSD License",
    ),
    "GPL": (
        "GNU General Public License, version 3",
        "GNU General Public License v2",
        "GNU GPL",
        "GPL-3.0",
        "GPLv3 license",
    ),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
    "MPL": ("Mozilla Public License, v. 2.0", "MPL-2.0"),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
    ),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives License", "CC BY-ND 4.0"),
    "public-domain": ("CC0 1.0 Universal Public Domain Dedication", "CC0 1.0"),
}
# Common phrasings of a licence grant. The placeholder is the licence name.
_GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under {}.",
    "License: {}",
)
# Excerpts from the public licence texts, plus SPDX tags, keyed by family.
_LICENCE_TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
        "SPDX-License-Identifier: MIT",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS',
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License",
        "SPDX-License-Identifier: GPL-2.0-or-later",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "SPDX-License-Identifier: Unlicense",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}
# Synthetic negative examples: none grants a known licence, but most share words with notices.
_NEGATIVE_SENTENCES = (
    "She lost her driving license under the new rules of the city.",
    "Researchers at MIT released a study of the tides in 2019.",
    "Sie kam mit dem Zug und ging mit der Zeit.",
    "The Apache web server was upgraded to version 2.4 last night.",
    "The general public may use the park free of charge.",
    "A gnu is the lesser of the two animals that graze under the trees.",
    "All seats are reserved, and the rights of the players were sold.",
    "Creative work by the House of Commons is rare.",
    "Send a copy to the office and cc the author by noon.",
    "This software is a program that reads a file and writes its source code.",
    "Licensed under the terms of a separate agreement with the customer.",
    "The bar is licensed to sell wine under the law of the state.",
    "Mozilla and BSD both run on this machine, in version 3.0 or 4.0.",
    "The name of the domain is public, and the text is available.",
    "It was the best of the work that they had done, and it is not for sale.",
    "Todos los días y tous les jours, alle sind da.",
)
_CONTEXT_TEMPLATES = (
    "{}",
    "{}",
    "Copyright 2021 The Authors. {}",
    "# {}",
    "{} See the file for details.",
)


def build_notice_templates() -> list[tuple[str, str]]:
    """Return the (family, text) notice templates used to confirm predictions."""
    grant_notices = [
        (family, grant.format(name))
        for family, names in _LICENCE_NAMES.items()
        for name in names
        for grant in _GRANT_TEMPLATES
    ]
    return grant_notices + [
        (family, text) for family, texts in _LICENCE_TEXTS.items() for text in texts
    ]


def generate_labelled_paragraphs(
    per_family: int = 200, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield (family, text) examples: notices with filler text, and negatives labelled `UNKNOWN`."""
    rng = Random(seed)
    notices = build_notice_templates()
    filler_words = " ".join(_NEGATIVE_SENTENCES).split()

    def sample_filler(max_words: int) -> str:
        return " ".join(rng.sample(filler_words, rng.randint(0, max_words)))

    for family in dict(notices):
        family_texts = [text for label, text in notices if label == family]
        for i in range(per_family):
            notice = rng.choice(_CONTEXT_TEMPLATES).format(
                family_texts[i % len(family_texts)]
            )
            yield family, f"{sample_filler(rng.choice((0, 30)))} {notice}".strip()
    for i in range(2 * per_family):
        yield UNKNOWN, rng.choice(_CONTEXT_TEMPLATES).format(
            _NEGATIVE_SENTENCES[i % len(_NEGATIVE_SENTENCES)]
        )
        yield UNKNOWN, sample_filler(rng.choice((3, 40)))
