"""Names, identifiers and opening sentences of licence families, and the notices they are seen in."""

from __future__ import annotations

#: For each family: its names as they follow "licensed under", its SPDX identifiers, and sentences of its texts or usual headers.
FAMILIES = {
    "Academic Free": (["the Academic Free License version 3.0", "the Academic Free License"], ["AFL-3.0"], []),
    "AGPL": (["the GNU Affero General Public License, version 3", "the GNU Affero General Public License", "the GNU AGPL", "the AGPLv3"],
             ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"],
             ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
              "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."]),
    "Apache": (["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache License", "the Apache 2.0 license"], ["Apache-2.0"],
               ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
                "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
                "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."]),
    "Artistic": (["the Artistic License 2.0", "the Artistic License"], ["Artistic-1.0", "Artistic-2.0"], []),
    "Boost": (["the Boost Software License, Version 1.0", "the Boost Software License"], ["BSL-1.0"],
              ["Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
               "http://www.boost.org/LICENSE_1_0.txt)"]),
    "BSD": (["the BSD 3-Clause License", "the BSD 2-Clause License", "the BSD License", "the New BSD License", "a BSD-style license"],
            ["BSD-2-Clause", "BSD-3-Clause", "0BSD"],
            ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
             "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
             "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."]),
    "Business Source": (["the Business Source License 1.1", "the Business Source License"], ["BUSL-1.1"], []),
    "CC BY": (["CC BY 4.0", "a Creative Commons Attribution 4.0 International License", "the Creative Commons Attribution License"], ["CC-BY-4.0", "CC-BY-3.0"], []),
    "CC BY-NC": (["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License",
                  "the Creative Commons Attribution-NonCommercial License"], ["CC-BY-NC-4.0"], []),
    "CC BY-NC-ND": (["CC BY-NC-ND 4.0", "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"], ["CC-BY-NC-ND-4.0"], []),
    "CC BY-NC-SA": (["CC BY-NC-SA 4.0", "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"], ["CC-BY-NC-SA-4.0"], []),
    "CC BY-ND": (["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"], ["CC-BY-ND-4.0"], []),
    "CC BY-SA": (["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License",
                  "the Creative Commons Attribution-ShareAlike License"], ["CC-BY-SA-4.0", "CC-BY-SA-3.0"],
                 ["Text is available under the Creative Commons Attribution-ShareAlike License; additional terms may apply."]),
    "CDDL": (["the Common Development and Distribution License", "the Common Development and Distribution License 1.0"], ["CDDL-1.0", "CDDL-1.1"],
             ["The contents of this file are subject to the terms of the Common Development and Distribution License (the \"License\")."]),
    "CeCILL": (["the CeCILL license", "the CeCILL-B license", "the CeCILL-C license"], ["CECILL-2.1", "CECILL-B", "CECILL-C"], []),
    "Common Public": (["the Common Public License 1.0", "the Common Public License"], ["CPL-1.0"], []),
    "Community Data": (["the Community Data License Agreement - Permissive, Version 2.0", "the Community Data License Agreement"], ["CDLA-Permissive-2.0"], []),
    "Database contents": (["the Open Data Commons Attribution License", "the Open Data Commons Attribution License v1.0"], ["ODC-By-1.0"], []),
    "Eclipse": (["the Eclipse Public License 2.0", "the Eclipse Public License"], ["EPL-1.0", "EPL-2.0"],
                ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"]),
    "Elastic": (["the Elastic License 2.0", "the Elastic License"], ["Elastic-2.0"], []),
    "EUPL": (["the European Union Public Licence", "the European Union Public Licence v. 1.2", "the EUPL"], ["EUPL-1.1", "EUPL-1.2"], []),
    "GFDL": (["the GNU Free Documentation License", "the GNU Free Documentation License, Version 1.3"], ["GFDL-1.2", "GFDL-1.3"],
             ["Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.3 "
              "or any later version published by the Free Software Foundation"]),
    "GPL": (["the GNU General Public License, version 3", "the GNU General Public License version 2 or later", "the GNU General Public License",
             "the GNU GPL", "the GPLv2", "the GPLv3"], ["GPL-2.0", "GPL-3.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"],
            ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
             "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."]),
    "ISC": (["the ISC License"], ["ISC"],
            ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
             "above copyright notice and this permission notice appear in all copies."]),
    "LGPL": (["the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License version 3", "the GNU Lesser General Public License",
              "the GNU LGPL", "the LGPLv3"], ["LGPL-2.1", "LGPL-3.0", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"],
             ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
              "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."]),
    "Microsoft Public": (["the Microsoft Public License", "the Microsoft Public License (Ms-PL)"], ["MS-PL"], []),
    "MIT": (["the MIT License", "the MIT license (MIT)", "the X11 License"], ["MIT", "X11"],
            ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
             "\"Software\"), to deal in the Software without restriction",
             "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
             "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
             "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."]),
    "MPL": (["the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0", "the Mozilla Public License", "the MPL 2.0"], ["MPL-1.1", "MPL-2.0"],
            ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."]),
    "NCSA": (["the University of Illinois/NCSA Open Source License"], ["NCSA"], []),
    "Open Database": (["the Open Database License", "the Open Data Commons Open Database License (ODbL)"], ["ODbL-1.0"],
                      ["This database is made available under the Open Database License: http://opendatacommons.org/licenses/odbl/1.0/"]),
    "Open Font": (["the SIL Open Font License, Version 1.1", "the SIL Open Font License"], ["OFL-1.1"],
                  ["This Font Software is licensed under the SIL Open Font License, Version 1.1."]),
    "Open Software": (["the Open Software License version 3.0", "the Open Software License"], ["OSL-3.0"], []),
    "OpenRAIL": (["the BigScience OpenRAIL-M license", "the CreativeML Open RAIL-M license"], [], []),
    "PHP": (["the PHP License, version 3.01", "the PHP License"], ["PHP-3.01"],
            ["This source file is subject to version 3.01 of the PHP license, that is bundled with this package in the file LICENSE"]),
    "PostgreSQL": (["the PostgreSQL License"], ["PostgreSQL"], []),
    "Public domain": (["the Unlicense", "CC0 1.0", "the Creative Commons CC0 1.0 Universal Public Domain Dedication"], ["Unlicense", "CC0-1.0"],
                      ["This work has been dedicated to the public domain.", "This work is in the public domain.",
                       "This is free and unencumbered software released into the public domain."]),
    "Python": (["the Python Software Foundation License", "the PSF License Agreement"], ["PSF-2.0", "Python-2.0"], []),
    "Server Side": (["the Server Side Public License", "the Server Side Public License, version 1"], ["SSPL-1.0"], []),
    "WTFPL": (["the WTFPL", "the Do What The Fuck You Want To Public License"], ["WTFPL"], []),
    "Zlib": (["the zlib License", "the zlib/libpng License"], ["Zlib"],
             ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
              "arising from the use of this software."]),
}

#: Licences outside these families: the first row teaches what an unknown licence looks like, the second only calibrates.
OTHERS = [
    ["the Adaptive Public License", "the Apple Public Source License", "the Attribution Assurance License", "the Eiffel Forum License",
     "the Entessa Public License Version 1.0", "the Fair License", "the Frameworx Open License", "the Intel Open Source License", "the Jabber Open Source License",
     "the Lucent Public License Version 1.02", "the Motosoto License", "the Multics License", "the Naumen Public License", "the Nokia Open Source License",
     "the OCLC Research Public License 2.0", "the Open Group Test Suite License", "the Q Public License"],
    ["the RealNetworks Public Source License", "the Reciprocal Public License 1.5", "the Ricoh Source Code Public License", "the Simple Public License",
     "the Sleepycat License", "the Sun Public License", "the Sybase Open Watcom Public License", "the Vovida Software License"],
]

#: Sentences in which a licence is named.
FORMS = ["Licensed under {}.", "Released under {}.", "This project is licensed under {}.", "This work is licensed under {}.",
         "Distributed under the terms of {}."]


def bare(name: str) -> str:
    """A licence's name without its article."""
    return name.removeprefix("the ").removeprefix("a ")


#: All notices of each family, and those that are a whole line by themselves.
NOTICES = {family: [*(form.format(name) for name in names for form in FORMS), *texts] for family, (names, _, texts) in FAMILIES.items()}
SHORT_NOTICES = {family: [*(lead + bare(name) for name in names for lead in ("", "The ", "License: ", "Licence: ")),
                          *(lead + key for key in keys for lead in ("SPDX-License-Identifier: ", "License: ")),
                          *(key for key in keys if any(c.isdigit() for c in key))] for family, (names, keys, _) in FAMILIES.items()}
