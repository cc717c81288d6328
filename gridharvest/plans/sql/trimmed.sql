-- Chained after a text: removes white space at both ends.
regexp_replace('^' || ${white_space} || '+|' || ${white_space} || '+\z', '', 'g')
