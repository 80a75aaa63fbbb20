"""Default templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies the license `label`.

    With `key_phrases`, a fuzzy match is allowed as long as it contains every key phrase. Without
    them, the full template text must match.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the three most common license families.
FAMILY_NAMES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Names and identifiers of specific licenses, and excerpts from their standard notices.
NOTICES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "bsl-1.0", "Boost Software License, Version 1.0", ("Boost Software License",)
    ),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    LicenseTemplate(
        "gpl-2.0",
        "GNU General Public License, version 2",
        ("GNU General Public", "version 2"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
        ("GNU General Public", "version 2"),
    ),
    LicenseTemplate("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    LicenseTemplate(
        "gpl-3.0",
        "GNU General Public License, version 3",
        ("GNU General Public", "version 3"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
        ("GNU General Public", "version 3"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("is hereby granted", "free of charge"),
    ),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = FAMILY_NAMES + NOTICES
