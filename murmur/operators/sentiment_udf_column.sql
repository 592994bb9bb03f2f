-- Every raw row with its sentiment score.
${scored_rows}
