-- Chained after a text: removes footnote marks and evens out minus signs and white space.
concat('')
    .regexp_replace('[¹²³⁴⁵⁶⁷⁸⁹⁰†‡]', '', 'g')
    .regexp_replace('\(([A-Za-z]|[ivxIVX]+)\)', '', 'g')
    .regexp_replace('\(([A-Za-z]|[ivxIVX]+)\)', '', 'g')
    .replace(chr(8722), '-')
    .regexp_replace(${white_space} || '+', ' ', 'g')
    .ltrim(' ')
    .rtrim(' ')
