"""Licence notice templates and the synthetic training paragraphs generated from them."""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence

UNKNOWN = "unknown"

# Standard short notices and key sentences from the public licence texts, by licence family.
NOTICES: Mapping[str, Sequence[str]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License, Version 2.0, January 2004",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met.",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-2.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation.",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation.",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "public-domain": (
        "Dedicated to the public domain under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

# Hard negatives: synthetic sentences that share words with the notices but state no licence.
_NON_LICENCE_PROSE = (
    "She lost her driving license and had to take the bus to work.",
    "The general public is invited to the opening of the new library.",
    "He studied software engineering at MIT and was released from the team in January 2004.",
    "The Apache people have lived in the region for many centuries.",
    "A gnu is a large antelope that lives in herds.",
    "All seats in the first row are reserved for members of the foundation.",
    "Human rights are the subject of an international agreement.",
    "The bar is licensed to sell wine under the terms of the new law.",
    "Version 2.0 of the program was published with more documentation files.",
    "You can modify the source code or use it in binary form.",
    "Admission is free of charge to any person under the age of 4.",
    "The House of Commons gave permission for this creative work.",
    "Smoking is strictly prohibited in any part of the building.",
    "The publisher sent a copy of the file to the public domain registry by cc.",
    "The Mozilla browser runs on BSD and on other systems.",
    "It is one of the things that we do, and this is to be done with or without them.",
    "They won 3 to 0, provided that the following game is not counted.",
    "Ask a lawyer which license is right for you.",
    "Licensed under the terms that your agreement states.",
)
_PARAGRAPHS_PER_FAMILY = 120


def generate_training_paragraphs(
    notices: Mapping[str, Sequence[str]], seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield ``(paragraph, family)`` training examples.

    Positives are notices augmented with word dropout and surrounding prose. Negatives are prose only.
    """
    rng = random.Random(seed)

    def drop_words(text: str, dropout_rate: float) -> str:
        return " ".join(word for word in text.split() if rng.random() >= dropout_rate)

    def sample_prose(n_sentences: int) -> list[str]:
        return [
            drop_words(text, rng.choice((0, 0.3, 0.7)))
            for text in rng.choices(_NON_LICENCE_PROSE, k=n_sentences)
        ]

    for family, texts in notices.items():
        for _ in range(_PARAGRAPHS_PER_FAMILY):
            notice = rng.choice(texts)
            notice = drop_words(
                notice, rng.choice((0, 0, 0.1)) if len(notice.split()) > 5 else 0
            )
            yield " ".join(
                [
                    *sample_prose(rng.choice((0, 0, 1, 2))),
                    notice,
                    *sample_prose(rng.choice((0, 0, 1, 2))),
                ]
            ), family
    for _ in range(_PARAGRAPHS_PER_FAMILY * max(len(notices) // 2, 1)):
        yield " ".join(sample_prose(rng.choice((1, 1, 1, 2, 4, 8)))), UNKNOWN
