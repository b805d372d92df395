-- Common words that no term report counts.
SELECT unnest(regexp_extract_all('
    that this with from have will been they were your also more when what then than some into
    over http https each which their about these would there where hello please thank thanks
    dear good very just like time here know need make take come back much such many well only
    even most after before first those other being both', '\w+')) AS term
