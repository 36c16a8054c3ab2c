SELECT parcelid, if(a + b + c IS NULL, NULL, [1, a, b, c, a * a, a * b, a * c, b * b, b * c, c * c]) AS terms
FROM (SELECT parcelid, bathroomcnt AS a, bedroomcnt AS b, calculatedfinishedsquarefeet AS c
    FROM properties_2017)
