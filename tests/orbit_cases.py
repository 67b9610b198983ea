"""Verification cases from Vallado et al. (AIAA 2006-6753): TLE lines and positions in km by minutes since epoch."""

CASES = {
    "near Earth, eccentric": (
        "1 00005U 58002B   00179.78495062  .00000023  00000-0  28098-4 0  4753",
        "2 00005  34.2682 348.7242 1859667 331.7664  19.3264 10.82419157413667",
        {
            0: (7022.46529266, -1400.08296755, 0.03995155),
            360: (-7154.03120202, -3783.17682504, -3536.19412294),
            4320: (-9060.47373569, 4658.70952502, 813.68673153),
        },
    ),
    "low perigee": (
        "1 88888U          80275.98708465  .00073094  13844-3  66816-4 0    87",
        "2 88888  72.8435 115.9689 0086731  52.6988 110.5714 16.05824518  1058",
        {
            0: (2328.96975262, -5995.22051338, 1719.97297192),
            1440: (2742.55398832, -6079.67009123, -326.39012649),
        },
    ),
    "nearly circular": (
        "1 28057U 03049A   06177.78615833  .00000060  00000-0  35940-4 0  1836",
        "2 28057  98.4283 247.6961 0000884  88.1964 271.9322 14.35478080140550",
        {
            0: (-2715.28237486, -6619.26436889, -0.01341443),
            120: (-1816.87920942, -1835.78762132, 6661.07926465),
        },
    ),
    "perigee below 156 km": (
        "1 28350U 04020A   06167.21788666  .16154492  76267-5  18678-3 0  8894",
        "2 28350  64.9977 345.6130 0024870 260.7578  99.9590 16.47856722116490",
        {
            0: (6333.08123128, -1580.82852326, 90.69355720),
            120: (-3990.93845855, 3052.98341907, 4155.32700629),
            1440: (-4527.90871828, -723.29199041, -4527.44608319),
            1560: None,
        },
    ),
    "perigee below 98 km": (
        "1 28872U 05037B   05333.02012661  .25992681  00000-0  24476-3 0  1534",
        "2 28872  96.4736 157.9986 0303955 244.0492 110.6523 16.46015938 10708",
        {
            0: (-6131.82730456, 2446.52815528, -253.64211033),
            50: (5548.43325922, -2480.16469245, -1979.24314527),
            55: None,
        },
    ),
    "deep space with drag": (
        "1 11801U          80230.29629788  .01431103  00000-0  14311-1      13",
        "2 11801  46.7916 230.4354 7318036  47.4722  10.4117  2.28537848    13",
        {
            0: (7473.37102491, 428.94748312, 5828.74846783),
            360: (-3305.22148694, 32410.84323331, -24697.16974954),
            1440: (9787.87836256, 33753.32249667, -15030.79874625),
        },
    ),
    "deep space, backwards in time": (
        "1 04632U 70093B   04031.91070959 -.00000084  00000-0  10000-3 0  9955",
        "2 04632  11.4628 273.1101 1450506 207.6000 143.9350  1.20231981 44145",
        {
            0: (2334.11450085, -41920.44035349, -0.03867437),
            -5184: (-29020.02587128, 13819.84419063, -5713.33679183),
        },
    ),
    "deep space, low inclination": (
        "1 23599U 95029B   06171.76535463  .00085586  12891-6  12956-2 0  2905",
        "2 23599   6.9327   0.2849 5782022 274.4436  25.2425  4.47796565123555",
        {
            0: (9892.63794341, 35.76144969, -1.08228838),
            720: (7140.41945884, 20539.25485336, 2501.21469368),
        },
    ),
    "half day, not resonant": (
        "1 28129U 03058A   06175.57071136 -.00000104  00000-0  10000-3 0   459",
        "2 28129  54.7298 324.8098 0048506 266.2640  93.1663  2.00562768 18443",
        {
            0: (21707.46412351, -15318.61752390, 0.13551152),
            120: (18616.75971861, 3166.15177043, 18833.41523210),
        },
    ),
    "half-day resonance, eccentricity to 0.65": (
        "1 26975U 78066F   06174.85818871  .00000620  00000-0  10000-3 0  6809",
        "2 26975  68.4714 236.1303 5602877 123.7484 302.5767  2.05657553 67521",
        {
            0: (-14506.92313768, -21613.56043281, 10.05018894),
            2880: (43.69305308, -8145.90299207, 11634.57079913),
        },
    ),
    "half-day resonance, eccentricity to 0.7": (
        "1 08195U 75081A   06176.33215444  .00000099  00000-0  11873-3 0   813",
        "2 08195  64.1586 279.0717 6877146 264.7651  20.2257  2.00491383225656",
        {
            0: (2349.89483350, -14785.93811562, 0.02119378),
            120: (15223.91713658, -17852.95881713, 25280.39558224),
            1440: (2890.80638268, -15446.43952300, 948.77010176),
            2880: (3417.20931586, -16038.79510665, 1894.74934058),
        },
    ),
    "half-day resonance, eccentricity to 0.715": (
        "1 09880U 77021A   06176.56157475  .00000421  00000-0  10000-3 0  9814",
        "2 09880  64.5968 349.3786 7069051 270.0229  16.3320  2.00813614112380",
        {
            0: (13020.06750784, -2449.07193500, 1.15896030),
            120: (19190.32482476, 9249.01266902, 26596.71345328),
            2880: (15500.53445068, -1332.90981042, 3419.72315308),
        },
    ),
    "half-day resonance, eccentricity above 0.715": (
        "1 22674U 93035D   06176.55909107  .00002121  00000-0  29868-3 0  6569",
        "2 22674  63.5035 354.4452 7541712 253.3264  18.7754  1.96679808 93877",
        {
            0: (14712.22023280, -1443.81061850, 0.83497888),
            2880: (-7331.65006707, -604.17323419, -2723.51014575),
        },
    ),
    "one-day resonance, inclined": (
        "1 14128U 83058A   06176.02844893 -.00000158  00000-0  10000-3 0  9627",
        "2 14128  11.4384  35.2134 0011562  26.4582 333.5652  0.98870114 46093",
        {
            0: (34747.57932696, 24502.37114079, -1.32832986),
            2880: (37802.25393045, 19433.57330019, -1198.66634226),
        },
    ),
    "one-day resonance, backwards in time": (
        "1 09998U 74033F   05148.79417928 -.00000112  00000-0  00000+0 0  4480",
        "2 09998   9.4958 313.1750 0270971 327.5225  30.8097  1.16186785 45878",
        {
            0: (25532.98947267, -27244.26327953, -1.11572421),
            -1440: (-11362.18265118, -35117.55867813, -5413.62537994),
        },
    ),
    "geostationary": (
        "1 28626U 05008A   06176.46683397 -.00000205  00000-0  10000-3 0  2190",
        "2 28626   0.0019 286.9433 0000335  13.7918  55.6504  1.00270176  4891",
        {
            0: (42080.71852213, -2646.86387436, 0.81851294),
            120: (37740.00085593, 18802.76872802, 3.45512584),
            1440: (42119.96263499, -1925.77567263, -0.19827433),
        },
    ),
    "inclination passing through zero": (
        "1 25954U 99060A   04039.68057285 -.00000108  00000-0  00000-0 0  6847",
        "2 25954   0.0004 243.8136 0001765  15.5294  22.7134  1.00271289 15615",
        {
            0: (8827.15660472, -41223.00971237, 3.63482963),
            -1440: (8118.18519221, -41368.40537378, 4.11046687),
        },
    ),
}
