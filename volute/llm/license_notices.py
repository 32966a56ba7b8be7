"""Reference notices that the licence scan uses for training and matching."""

# Common one-line notices for each licence family, plus the opening words of its standard text or header.
LICENSE_NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License.",
        "Licensed under the GNU GPL.",
        "SPDX-License-Identifier: GPL-2.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU Lesser General Public License.",
        "Licensed under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-2.1",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU Affero General Public License.",
        "Licensed under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Text is available under the Creative Commons Attribution-NonCommercial-ShareAlike License.",
    ),
    "public-domain": (
        "Dedicated to the public domain under CC0 1.0.",
        "This work is in the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
}

# Synthetic sentences that use licence vocabulary but declare no licence, or one outside the families above.
HARD_NEGATIVES = (
    "Released under the Example License.",
    "This work is licensed under the Sample Public License, version 2.0.",
    "SPDX-License-Identifier: Other-1.0",
    "She studied at MIT and now works for the general public.",
    "The prisoner was released under the terms of an amnesty.",
    "You need a license to drive on a public road.",
    "The restaurant is licensed to sell wine, and all tables are reserved.",
    "The Apache web server was updated to version 2.0.",
    "All citizens have equal rights under the law.",
    "The gnu is an antelope, and the lesser kudu is another.",
    "This work is a creative study of the commons, published by an international foundation.",
    "Permission is needed to copy or modify the following files.",
    "The engine of 50 cc was replaced by a 4.0 litre one.",
    "Mozilla released a new version of its software with source code and documentation.",
    "The project is in the domain of public health.",
)
