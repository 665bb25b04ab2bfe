"""License notice templates used to train the license classifier and confirm its predictions."""


def _citation_variants(*names: str) -> tuple[str, ...]:
    """Combine each name with licensing keywords, since a bare name does not count as a notice."""
    formats = ("under {}", "under the {}", "License: {}", "{} license")
    return tuple(fmt.format(name) for name in names for fmt in formats)


def _creative_commons_variants(*suffixes: str) -> tuple[str, ...]:
    return tuple(f"Creative Commons Attribution-{suffix}" for suffix in suffixes)


# License names and standard sentences that appear in notices, by family.
TEMPLATES = {
    "mit": (
        "MIT License",
        "MIT Licence",
        "License: MIT",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ),
    "apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache-2.0",
    ),
    "bsd": (
        "BSD License",
        "BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "gpl": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        *_citation_variants("GPL", "GPLv2", "GPLv3"),
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
        *_citation_variants("LGPL", "LGPLv3"),
    ),
    "agpl": (
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "GNU AGPL",
        "AGPL-3.0",
        *_citation_variants("AGPL", "AGPLv3"),
    ),
    "mpl": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "cc-by": (
        *_citation_variants("CC BY"),
        "CC BY 2.0",
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution",
        "Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-sa": (
        "CC BY-SA",
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        *_creative_commons_variants("ShareAlike", "Share Alike"),
    ),
    "cc-by-nd": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        *_creative_commons_variants("NoDerivatives", "NoDerivs", "No Derivative Works"),
    ),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        *_creative_commons_variants(
            "NonCommercial",
            "NonCommercial-ShareAlike",
            "NonCommercial-NoDerivs",
            "NonCommercial-NoDerivatives",
        ),
        *_creative_commons_variants(
            "Non-Commercial",
            "Non-Commercial Share Alike",
            "Noncommercial-No Derivative Works",
        ),
    ),
    "public-domain": (
        "CC0 1.0",
        *_citation_variants("CC0"),
        "Public Domain Dedication",
        "The Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means "
        "without the prior written permission of the publisher",
    ),
}

_NONCOMMERCIAL_TERMS = ("nc", "noncommercial", "non commercial")
_NO_DERIVATIVES_TERMS = (
    "nd",
    "noderivs",
    "noderivatives",
    "no derivs",
    "no derivative",
    "no derivatives",
)

# Unigrams and bigrams that exclude a family because they indicate a more restrictive license.
RESTRICTIONS = {
    "cc-by": (
        *_NONCOMMERCIAL_TERMS,
        *_NO_DERIVATIVES_TERMS,
        "sa",
        "sharealike",
        "share alike",
    ),
    "cc-by-sa": (*_NONCOMMERCIAL_TERMS, *_NO_DERIVATIVES_TERMS),
    "cc-by-nd": _NONCOMMERCIAL_TERMS,
}

# Family-neutral format strings with a placeholder for the license name.
NOTICE_FORMATS = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Licensed under the {}; you may not use this file except in compliance with the License.",
    "Released under the {}.",
    "Copyright (c) 2020 the authors. {}.",
    "Text is available under the {}; additional terms may apply.",
    "This work is licensed under a {}.",
    "This source code is subject to the terms of the {} that can be found in the LICENSE file.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
)

# Hard negatives: licenses outside the known families, and phrases that only resemble notices.
OTHER_LICENSE_TEXTS = (
    "Eclipse Public License, version 2.0",
    "Open Font License, Version 1.1",
    "Artistic License 2.0",
    "Business Source License",
    "European Union Public Licence",
    "Open Government Licence 3.0",
    "same license as the original",
    "end user license agreement",
    "driving license",
    "Apache 2.0 web server",
    "sent in cc by mistake",
    "a motor of 250 cc by 2.0 metres",
    "permission of the general public",
    "human rights are not reserved for all of the few",
    "domain name is public",
    "warranty covers parts and labour",
)
