"""Wordings of common licenses and license notices that the scan looks for.

Words in braces tell a license from its relatives; a document must have them
exactly so.
"""

NOTICES = {
    "MIT": [
        "Released under the {MIT License}.",
        "Licensed under the {MIT License}.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to {deal in the Software} without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "{subject to the following conditions}:",
    ],
    "Apache-2.0": [
        "Licensed under the {Apache License}, Version {2.0}.",
        "Licensed under the {Apache License}, Version {2.0} (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Released under the {BSD License}.",
        "Licensed under the {BSD License}.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute {this software for any purpose with or without fee} is "
        "hereby {granted, provided that} the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "MIT-0": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished {to do so. "
        "The Software is provided} \"as is\"",
    ],
    "NCSA": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to {deal with the Software} without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby {granted. The software is provided} \"as is\"",
    ],
    "Zlib": [
        "Released under the {zlib License}.",
        "Licensed under the {zlib License}.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions:",
    ],
    "BSL-1.0": [
        "Distributed under the {Boost Software License}, Version {1.0}.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
        "software and accompanying documentation covered by this license",
    ],
    "EPL-2.0": [
        "Licensed under the {Eclipse Public License}, version {2.0}.",
        "This program and the accompanying materials are made available under the terms of the {Eclipse Public "
        "License} {2.0} which is available at",
    ],
    "EPL-1.0": [
        "Licensed under the {Eclipse Public License}, version {1.0}.",
        "All rights reserved. This program and the accompanying materials are made available under the terms of "
        "the {Eclipse Public License} {v1.0} which accompanies this distribution",
    ],
    "MPL-1.1": [
        "The contents of this file are subject to the {Mozilla Public License} Version {1.1} (the \"License\"); you "
        "may not use this file except in compliance with the License.",
    ],
    "ECL-2.0": [
        "Licensed under the {Educational Community License}, Version {2.0} (the \"License\"); you may not use this "
        "file except in compliance with the License.",
    ],
    "EUPL-1.2": ["Licensed under the {EUPL}, Version {1.2}"],
    "Artistic-2.0": ["Licensed under the {Artistic License}, version {2.0}."],
    "CC0-1.0": [
        "Licensed under {CC0 1.0}.",
        "This work is dedicated to the public domain under {CC0 1.0}.",
        "This work is licensed under a Creative Commons {CC0 1.0} Universal License.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
        "rights to this software to the public domain worldwide.",
    ],
}

for _license, _name, _version in (
    ("GPL-3.0", "GNU General Public License", "3"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
):
    _free = f"This program is free software: you can redistribute it and/or modify it under the terms of the {{{_name}}}"
    NOTICES[_license] = [
        f"This work is licensed under the {{{_name}}}, version {{{_version}}}.",
        f"This work is licensed under the {{{_name}}} {{v{_version}}}.",
        f"{_free} as published by the Free Software Foundation, either version {{{_version}}} of the License, or (at "
        "your option) any later version.",
        f"{_free} version {{{_version}}} as published by the Free Software Foundation.",
    ]

for _parts, _name in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version, _scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        # Versions before 4.0 write NoDerivs.
        _title = _name if _version == "4.0" else _name.replace("NoDerivatives", "NoDerivs")
        NOTICES[f"CC-{_parts}-{_version}"] = [
            f"Licensed under CC {{{_parts} {_version}}}.",
            f"This work is licensed under a Creative Commons {{{_title} {_version}}} {_scope} License.",
            f"This work is licensed under a Creative Commons {{{_title} License}}, version {{{_version}}}.",
        ]
